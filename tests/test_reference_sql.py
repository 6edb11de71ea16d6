"""Every job that states its result in DuckDB SQL returns exactly that result.

Runs on the small tables and on the odd-rows copy (NULLs, repeated rows and keys).
"""

import pytest

from dealsight.plans import analysis, companies, dealflow, documents, investors, retrieval, streams
from helpers import duck, spark_rows, sql_rows

CASES = {
    "company_trends": (companies.company_trends, companies.COMPANY_TRENDS_SQL),
    "deal_flow_by_industry": (dealflow.deal_flow_by_industry, dealflow.DEAL_FLOW_BY_INDUSTRY_SQL),
    "refine_companies": (companies.refine_companies, companies.REFINE_COMPANIES_SQL),
    "funding_to_usd": (companies.funding_to_usd, companies.FUNDING_TO_USD_SQL),
    "revenue_to_usd": (companies.revenue_to_usd, companies.REVENUE_TO_USD_SQL),
    "lenient_numbers": (companies.lenient_numbers, companies.LENIENT_NUMBERS_SQL),
    "refined_increment": (companies.refined_increment, companies.REFINED_INCREMENT_SQL),
    "company_merged": (companies.company_merged, companies.COMPANY_MERGED_SQL),
    "best_row_per_company": (companies.best_row_per_company, companies.BEST_ROW_PER_COMPANY_SQL),
    "top_competitors": (companies.top_competitors, companies.TOP_COMPETITORS_SQL),
    "city_distribution": (companies.city_distribution, companies.CITY_DISTRIBUTION_SQL),
    "display_formats": (companies.display_formats, companies.DISPLAY_FORMATS_SQL),
    "competitor_series": (companies.competitor_series, companies.COMPETITOR_SERIES_SQL),
    "startup_competitors": (companies.startup_competitors, companies.STARTUP_COMPETITORS_SQL),
    "series_json_roundtrip": (companies.series_json_roundtrip, companies.SERIES_JSON_ROUNDTRIP_SQL),
    "question_retrieval": (retrieval.question_retrieval, retrieval.QUESTION_RETRIEVAL_SQL),
    "industry_competitors_route": (companies.industry_competitors_route, companies.INDUSTRY_COMPETITORS_ROUTE_SQL),
    "resolve_company": (companies.resolve_company, companies.RESOLVE_COMPANY_SQL),
    "upsert_company_updates": (companies.upsert_company_updates, companies.UPSERT_COMPANY_UPDATES_SQL),
    "run_outcome_counts": (companies.run_outcome_counts, companies.RUN_OUTCOME_COUNTS_SQL),
    "validate_submissions": (dealflow.validate_submissions, dealflow.VALIDATE_SUBMISSIONS_SQL),
    "founder_rows": (dealflow.founder_rows, dealflow.FOUNDER_ROWS_SQL),
    "entity_lookup": (dealflow.entity_lookup, dealflow.ENTITY_LOOKUP_SQL),
    "name_exists": (dealflow.name_exists, dealflow.NAME_EXISTS_SQL),
    "portfolio_by_status": (dealflow.portfolio_by_status, dealflow.PORTFOLIO_BY_STATUS_SQL),
    "portfolio_cards": (dealflow.portfolio_cards, dealflow.PORTFOLIO_CARDS_SQL),
    "status_labels": (dealflow.status_labels, dealflow.STATUS_LABELS_SQL),
    "update_status": (dealflow.update_status, dealflow.UPDATE_STATUS_SQL),
    "register_investors": (dealflow.register_investors, dealflow.REGISTER_INVESTORS_SQL),
    "investor_labels": (dealflow.investor_labels, dealflow.INVESTOR_LABELS_SQL),
    "post_money_valuation": (dealflow.post_money_valuation, dealflow.POST_MONEY_VALUATION_SQL),
    "record_ids": (dealflow.record_ids, dealflow.RECORD_IDS_SQL),
    "document_key": (dealflow.document_key, dealflow.DOCUMENT_KEY_SQL),
    "startup_onboarding": (dealflow.startup_onboarding, dealflow.STARTUP_ONBOARDING_SQL),
    "patch_startup_columns": (dealflow.patch_startup_columns, dealflow.PATCH_STARTUP_COLUMNS_SQL),
    "link_investors": (dealflow.link_investors, dealflow.LINK_INVESTORS_SQL),
    "upsert_startups": (dealflow.upsert_startups, dealflow.UPSERT_STARTUPS_SQL),
    "url_list_parse": (dealflow.url_list_parse, dealflow.URL_LIST_PARSE_SQL),
    "index_new_startups": (analysis.index_new_startups, analysis.INDEX_NEW_STARTUPS_SQL),
    "question_gate": (retrieval.question_gate, retrieval.QUESTION_GATE_SQL),
    "assemble_pages": (documents.assemble_pages, documents.ASSEMBLE_PAGES_SQL),
    "industry_key": (documents.industry_key, documents.INDUSTRY_KEY_SQL),
    "industry_report_lookup": (documents.industry_report_lookup, documents.INDUSTRY_REPORT_LOOKUP_SQL),
    "report_manifest_union": (documents.report_manifest_union, documents.REPORT_MANIFEST_UNION_SQL),
    "document_archive": (documents.document_archive, documents.DOCUMENT_ARCHIVE_SQL),
    "report_summary_append": (documents.report_summary_append, documents.REPORT_SUMMARY_APPEND_SQL),
    "no_answer_flag": (documents.no_answer_flag, documents.NO_ANSWER_FLAG_SQL),
    "vector_top_k": (retrieval.vector_top_k, retrieval.VECTOR_TOP_K_SQL),
    "federated_top_k": (retrieval.federated_top_k, retrieval.FEDERATED_TOP_K_SQL),
    "hit_source_counts": (retrieval.hit_source_counts, retrieval.HIT_SOURCE_COUNTS_SQL),
    "retrieval_context": (retrieval.retrieval_context, retrieval.RETRIEVAL_CONTEXT_SQL),
    "investor_matches": (investors.investor_matches, investors.INVESTOR_MATCHES_SQL),
    "venture_groups": (dealflow.venture_groups, dealflow.VENTURE_GROUPS_SQL),
    "valuation_check": (investors.valuation_check, investors.VALUATION_CHECK_SQL),
    "report_page_stream": (streams.report_page_stream, streams.REPORT_PAGE_STREAM_SQL),
    "status_update_stream": (None, dealflow.STATUS_UPDATE_STREAM_SQL),
}


def _check(spark, folder, name):
    job, sql = CASES[name]
    if job is None:
        from dealsight.plans import streams
        job = getattr(streams, name)
    df = job(spark, folder)
    cols, expected = sql_rows(duck(folder), sql)
    assert df.columns == cols
    assert spark_rows(df) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)
