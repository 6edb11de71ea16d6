"""Stored HTML pages → rows, parsed inside Spark tasks with ``mapInPandas``.

Each page is parsed once into a nested row (listing rows, first body row,
pagination labels, update cards); the jobs then explode or aggregate those
columns with native operators. Columns that a job needs beside the HTML go through the parser with it,
so pages are read once and parsed text is never shuffled to find them again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import html as H
from ..session import ensure_workers_import

S = T.StringType()

PARSED_SCHEMA = T.StructType([
    T.StructField("has_table", T.BooleanType()),
    T.StructField("body_rows", T.IntegerType()),
    T.StructField("first_row", S),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("cells", T.ArrayType(S)),
        T.StructField("company_href", S),
        T.StructField("industry_href", S),
    ]))),
    T.StructField("labels", T.ArrayType(S)),
    T.StructField("cards", T.ArrayType(T.StructType([
        T.StructField("ok", T.BooleanType()),
        T.StructField("company", S),
        T.StructField("funding", S),
        T.StructField("valuation", S),
        T.StructField("revenue", S),
        T.StructField("growth", S),
    ]))),
])

TEXT_SCHEMA = T.StructType([
    T.StructField("title", S),
    T.StructField("text", S),
])


def _with_parsed(pages: DataFrame, parse, schema: T.StructType) -> DataFrame:
    """All columns of ``pages`` but the HTML, and those that ``parse`` makes of it."""
    def run(batches):
        for pdf in batches:
            yield pd.concat([pdf.drop(columns="html"), parse(pdf)], axis=1)

    ensure_workers_import(pages.sparkSession)
    kept = [f for f in pages.schema if f.name != "html"]
    return pages.mapInPandas(run, T.StructType([*kept, *schema]))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse listing and update pages (``kind``, ``html`` and any other columns); one nested row per page."""
    def parse(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind, html in zip(pdf["kind"], pdf["html"]):
            doc = H.parse(html)
            table = H.first_listing_table(doc) if kind != "updates" else None
            body = H.body_rows(table) if table is not None else []
            out.append({
                "has_table": table is not None,
                "body_rows": len(body),
                "first_row": body[0].text().strip() if body else None,
                "rows": H.listing_rows(table) if table is not None else [],
                "labels": H.pagination_labels(doc) if kind != "updates" else [],
                "cards": H.update_cards(doc) if kind == "updates" else [],
            })
        return pd.DataFrame(out, columns=PARSED_SCHEMA.names)

    return _with_parsed(pages, parse, PARSED_SCHEMA)


def page_text(pages: DataFrame) -> DataFrame:
    """Title and visible body text of every page (``html`` and any other columns)."""
    def parse(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([H.page_text(html) for html in pdf["html"]], columns=TEXT_SCHEMA.names)

    return _with_parsed(pages, parse, TEXT_SCHEMA)


def slug_name(href: Column, fallback: Column) -> Column:
    """Name from a link target: the part after the last ``/`` with ``_`` as space; else ``fallback``."""
    slug = F.translate(F.substring_index(href, "/", -1), "_", " ")
    return F.when(href.isNull() | (slug == ""), fallback).otherwise(slug)
