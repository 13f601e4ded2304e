"""Per-work records shown by the bot: the detail record of a cited work and the card
of a work, built for any set of work rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import first_author, join_keywords, sum_citations, truncate_title

DETAIL_COLUMNS = ["id", "title", "doi", "publication_date", "type", "is_oa", "domain", "field",
                  "subfield", "citations_past_decade", "keywords", "fwci"]
CARD_COLUMNS = ["openalex_url", "title", "first_author", "publication_date", "cited_by_count",
                "type", "domain", "subfield"]


def work_details(works: DataFrame) -> DataFrame:
    """Typed detail record: topic names, open-access flag, citations summed over years
    (entries with a null year skipped, null counts as 0) and joined keyword names."""
    topic = F.col("primary_topic")
    return works.select(
        "id", F.col("display_name").alias("title"), "doi", "publication_date", "type",
        F.col("open_access.is_oa").alias("is_oa"),
        topic["domain"]["display_name"].alias("domain"),
        topic["field"]["display_name"].alias("field"),
        topic["subfield"]["display_name"].alias("subfield"),
        sum_citations("counts_by_year").alias("citations_past_decade"),
        join_keywords("keywords").alias("keywords"),
        "fwci")


def work_card(works: DataFrame, title_width: int = 50) -> DataFrame:
    """Card: shortened title, first author, date, citations, link, type and topic."""
    topic = F.col("primary_topic")
    return works.select(
        F.col("id").alias("openalex_url"),
        truncate_title("display_name", title_width).alias("title"),
        first_author("authorships").alias("first_author"),
        "publication_date", "cited_by_count", "type",
        topic["domain"]["display_name"].alias("domain"),
        topic["subfield"]["display_name"].alias("subfield"))


def random_work(works: DataFrame, seed: str) -> DataFrame:
    """The current version of the work whose MD5 of ``seed + ':' + id`` is smallest.

    One ordered top-1 over the export: the hash picks the id and the newest update its
    current version, with no shuffle of the corpus.
    """
    key = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("id")))
    return works.orderBy(key.asc(), F.col("updated_date").desc()).limit(1)
