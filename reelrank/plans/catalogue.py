"""Catalogue jobs over a table set: tag sets, search documents and attribute rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog, content
from reelrank.sources.store import replace_table
from reelrank.sources.tables import Tables
from reelrank.session import scratch_dir


def film_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.film_tag_sets(Tables(spark, root).film_tags)


def new_film_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The known films most like each film that the stored model does not know yet."""
    t = Tables(spark, root)
    return content.new_film_neighbours(t.films, t.film_tags, t.film_factors)


def film_attributes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.film_attributes(Tables(spark, root).films)


def film_search_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the search documents, export them as JSON keyed by mid, and return the documents."""
    t = Tables(spark, root)
    docs = catalog.film_search_documents(t.films, t.film_tags)
    out = out or scratch_dir(spark, "search-documents")
    replace_table(catalog.search_document_rows(docs), out, fmt="json", options={"ignoreNullFields": "false"})
    return docs
