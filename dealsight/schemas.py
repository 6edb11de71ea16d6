"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never with schema inference, so a
column whose type drifts fails loudly at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGING_COLUMNS = ["rank", "company", "city", "country", "funding", "industry", "employees", "revenue",
                   "emp_growth_percent"]

STAGING = _schema(*[(c, S) for c in STAGING_COLUMNS])

STAGED_LISTINGS = _schema(*[(c, S) for c in STAGING_COLUMNS], ("load_date", T.DateType()), ("page_range", S))

REFINED = _schema(("rank", L), ("company", S), ("city", S), ("country", S), ("funding", D), ("industry", S),
                  ("employees", L), ("revenue", D), ("emp_growth_percent", D))

MERGED = _schema(("company", S), ("short_description", S), ("industry", S), ("revenue", D), ("employees", L),
                 ("emp_growth_percent", D), ("city", S), ("country", S), ("homepage_url", S), ("linkedin_url", S),
                 ("cb_url", S), ("updated_at", TS))

LISTING_PAGES = _schema(("page_id", L), ("crawl_id", L), ("kind", S), ("page_no", I), ("url", S),
                        ("fetched_at", TS), ("html", S))

UPDATE_CARDS = _schema(("seq", L), ("scraped_at", TS), ("company", S), ("funding", S), ("valuation", S),
                       ("revenue", S), ("growth", S))

ORG_DIRECTORY = _schema(("name", S), ("short_description", S), ("homepage_url", S), ("linkedin_url", S),
                        ("cb_url", S), ("updated_at", TS), ("city", S), ("country_code", S))

INVESTORS = _schema(("investor_id", L), ("first_name", S), ("last_name", S), ("email_address", S),
                    ("username", S), ("created_at", TS))

STARTUPS = _schema(("startup_id", L), ("startup_name", S), ("industry", S), ("email_address", S),
                   ("website_url", S), ("funding_amount_requested", D), ("round_type", S), ("equity_offered", D),
                   ("pre_money_valuation", D), ("post_money_valuation", D), ("summary_report", S),
                   ("analytics_report", S), ("news_report", S), ("pitch_deck_link", S), ("pitch_deck_filename", S),
                   ("competitor_visualizations", S), ("created_at", TS))

DEAL_LINKS = _schema(("map_id", L), ("startup_id", L), ("investor_id", L), ("status", S),
                     ("invested_amount", MONEY), ("created_at", TS))

FOUNDERS = _schema(("map_id", L), ("startup_name", S), ("founder_name", S), ("founder_linkedin", S),
                   ("created_at", TS))

INDUSTRY_REPORTS = _schema(("id", S), ("industry_name", S), ("report_summary", S), ("created_at", TS),
                           ("updated_at", TS))

REPORT_PAGES = _schema(("document_id", S), ("page_no", I), ("report_name", S), ("industry", S), ("url", S),
                       ("text", S))

VECTOR_STORE = _schema(("vec_id", S), ("corpus", S), ("embedding", T.ArrayType(T.FloatType())), ("text", S),
                       ("industry", S), ("year", S), ("document_id", S), ("startup_name", S),
                       ("linkedin_urls", S), ("original_filename", S), ("s3_location", S),
                       ("upload_timestamp", S), ("invested", S))

QUESTIONS = _schema(("query_id", L), ("asked_at", TS), ("text", S), ("industry", S),
                    ("embedding", T.ArrayType(T.FloatType())))

API_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("route", S), ("body", S))

SEARCH_RESPONSES = _schema(("search_id", L), ("startup_id", L), ("searched_at", TS), ("num", I), ("body", S))

DECK_TEXTS = _schema(("deck_id", L), ("uploaded_at", TS), ("startup_name", S), ("industry", S), ("linkedin_urls", S),
                     ("original_filename", S), ("text", S))

REPORT_MANIFEST = _schema(("entry_id", L), ("report_name", S), ("kind", S), ("url_no", I), ("url", S))

REPORT_FILES = _schema(("url", S), ("fetched_at", TS), ("status", I), ("content", T.BinaryType()))

PAGES = _schema(("page_id", L), ("url", S), ("html", S))

CONVERSATIONS = _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S))

MODEL_LOG = _schema(("timestamp", TS), ("startup_name", S), ("industry", S), ("model", S), ("prompt", S),
                    ("response", S), ("response_time_ms", L), ("tokens_used", L), ("session_id", S))

TABLES = {
    "staged_listings": STAGED_LISTINGS,
    "listing_pages": LISTING_PAGES,
    "update_cards": UPDATE_CARDS,
    "org_directory": ORG_DIRECTORY,
    "investors": INVESTORS,
    "startups": STARTUPS,
    "deal_links": DEAL_LINKS,
    "industry_reports": INDUSTRY_REPORTS,
    "report_pages": REPORT_PAGES,
    "vector_store": VECTOR_STORE,
    "questions": QUESTIONS,
    "api_requests": API_REQUESTS,
    "search_responses": SEARCH_RESPONSES,
    "deck_texts": DECK_TEXTS,
    "report_manifest": REPORT_MANIFEST,
    "report_files": REPORT_FILES,
    "pages": PAGES,
    "conversations": CONVERSATIONS,
}
