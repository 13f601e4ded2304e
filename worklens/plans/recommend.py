"""Daily recommendations from the works landed for a run date: the best-scored work per
domain, a work for a trending title phrase, and the works the run cites most."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, short_id
from worklens.operators import phrases as ph
from worklens.operators.filters import positive_score
from worklens.operators.ranking import best_per_group, pick_by_count, seeded_ranks, top_k
from worklens.operators.references import cited_ids
from worklens.operators.versions import latest_per_id
from worklens.plans.cards import DETAIL_COLUMNS, work_details

HIGHLIGHT_COLUMNS = ["execution_date", "openalex_url", "doi", "title", "publication_date", "fwci",
                     "domain_id", "domain_name", "work_id"]
KEYWORD_COLUMNS = ["execution_date", "keyword", "work_id", "domain_id", "domain_name", "title",
                   "openalex_url", "doi", "publication_date"]
CITED_COLUMNS = ["execution_date", *DETAIL_COLUMNS, "ref_cnt_in_source"]
FEED_COLUMNS = ["execution_date", "title", "url", "type", "keyword"]
EN_THRESHOLD = 0.65


def highlights(flat: DataFrame) -> DataFrame:
    """Best work per (domain id, domain name): greatest fwci, then earliest publication,
    then smallest work id (nulls last). Works without a topic form the group ('None', '')."""
    order = [F.col("fwci").desc_nulls_last(), F.col("publication_date").asc_nulls_last(),
             F.col("work_id").asc()]
    return best_per_group(flat, ["domain_id", "domain_name"], order).select(*HIGHLIGHT_COLUMNS)


def highlights_by_run(flat: DataFrame) -> DataFrame:
    """``highlights`` of several runs at once, grouped by run date as well."""
    order = [F.col("fwci").desc_nulls_last(), F.col("publication_date").asc_nulls_last(),
             F.col("work_id").asc()]
    return best_per_group(flat, ["execution_date", "domain_id", "domain_name"], order).select(
        *HIGHLIGHT_COLUMNS)


def english_titles(run_objects: DataFrame, model) -> DataFrame:
    """Run objects whose title is English with confidence at least 0.65 (null titles fail)."""
    from worklens.operators.language import language_confidence
    keys = [c for c in ("path", "_pos") if c in run_objects.columns]
    scored = language_confidence(
        model, run_objects.select(*keys, "id", F.col("display_name").alias("title")), "title")
    return scored.where(F.col("en_confidence") >= EN_THRESHOLD).select(*keys, "id", "title", "en_confidence")


def trending_phrases(titles: DataFrame, ds, stop_words: Iterable[str], k: int = 5) -> DataFrame:
    """The ``k`` best unblocked phrases of ``titles.title``, ranked."""
    scores = ph.phrase_scores(titles, "title", stop_words)
    best = ph.top_phrases(ph.drop_blocked(scores), k)
    return best.select(date_literal(ds).alias("execution_date"), F.col("rank").cast("int"),
                       "phrase", "score")


def keyword_recommendation(ranked_phrases: DataFrame, search: Callable[[str | None, int], DataFrame], ds, seed=1,
                           n_phrases: int = 5, n_hits: int = 10) -> DataFrame:
    """One phrase and one matching corpus work, chosen by a seeded pick from the ranked
    phrases and then from the ranked hits of ``search`` (no row when either list is empty)."""
    phrase_ranks = seeded_ranks(seed, n_phrases)
    hit_ranks = seeded_ranks(seed, n_hits, draws_before=1, first_pool=n_phrases)
    chosen = pick_by_count(ranked_phrases.select("rank", "phrase"), phrase_ranks).first()
    phrase = chosen["phrase"] if chosen else None
    hit = pick_by_count(search(phrase, n_hits), hit_ranks)
    topic = F.col("primary_topic")
    return hit.select(
        date_literal(ds).alias("execution_date"), F.lit(phrase).cast("string").alias("keyword"),
        short_id("id").alias("work_id"), topic["domain"]["id"].alias("domain_id"),
        topic["domain"]["display_name"].alias("domain_name"),
        F.col("display_name").alias("title"), F.col("id").alias("openalex_url"), "doi",
        "publication_date")


def top_referenced(run_objects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids the run's objects reference most (count desc, id asc), with rank."""
    counts = cited_ids(run_objects).groupBy("cited_id").agg(F.count("*").alias("ref_cnt_in_source"))
    return top_k(counts, [F.col("ref_cnt_in_source").desc(), F.col("cited_id").asc()], k)


def _works_for_ids(works: DataFrame, ids: DataFrame) -> DataFrame:
    """Export rows of a bounded id list (a top-k result, at most k rows broadcast)."""
    return works.join(F.broadcast(ids.select(F.col("cited_id").alias("id")).distinct()), "id",
                      "left_semi")


def top_referenced_ids(run_objects: DataFrame, works: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most referenced ids and whether each occurs as a work id."""
    top = top_referenced(run_objects, k)
    known = _works_for_ids(works.select("id"), top).select(F.col("id").alias("_known")).distinct()
    return (top.join(known, F.col("cited_id") == F.col("_known"), "left")
            .select(F.col("rank").cast("int"), F.col("cited_id").alias("id"), "ref_cnt_in_source",
                    F.col("_known").isNotNull().alias("resolves")))


def most_referenced(run_objects: DataFrame, works: DataFrame, ds, k: int = 10, n: int = 3) -> DataFrame:
    """The first ``n`` of the ``k`` most referenced ids that resolve to a current work,
    with their detail records. Only the ``k`` ids' versions are read from the export."""
    top = top_referenced(run_objects, k)
    current = latest_per_id(_works_for_ids(works, top))
    details = work_details(current)
    found = top.join(details, F.col("cited_id") == F.col("id"))
    return top_k(found, [F.col("rank").asc()], n, rank_col="_pos").select(
        date_literal(ds).alias("execution_date"), *DETAIL_COLUMNS,
        F.col("ref_cnt_in_source").cast("long"))


def recommendation_feed(highlight_rows: DataFrame, keyword_rows: DataFrame, cited_rows: DataFrame,
                        ds, labels: dict[str, str] | None = None) -> DataFrame:
    """Distinct ``(title, url, type, keyword)`` rows of the day: highlights with a positive
    score (linking the work), the keyword pick and the cited works (linking the DOI)."""
    labels = {"highlight": "highlight", "keyword": "keyword", "cited": "cited", **(labels or {})}
    no_kw = F.lit(None).cast("string")
    hl = positive_score(highlight_rows).select(
        "title", F.col("openalex_url").alias("url"), F.lit(labels["highlight"]).alias("type"),
        no_kw.alias("keyword"))
    kw = keyword_rows.select("title", F.col("doi").alias("url"),
                             F.lit(labels["keyword"]).alias("type"), "keyword")
    ct = cited_rows.select("title", F.col("doi").alias("url"), F.lit(labels["cited"]).alias("type"),
                           no_kw.alias("keyword"))
    return (hl.unionByName(kw).unionByName(ct).distinct()
            .select(date_literal(ds).alias("execution_date"), "title", "url", "type", "keyword"))
