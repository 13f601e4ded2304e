"""What the corpus says about its authors, its fields and past recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, safe_name
from worklens.operators.filters import positive_score
from worklens.operators.versions import latest_per_id
from worklens.plans.recommend import highlights_by_run
from worklens.session import keep
from worklens.sources import landing

FIELD = "primary_topic.field.display_name"


def author_profiles(works: DataFrame) -> DataFrame:
    """One row per author id of the current works: name, works, citations, h-index, first and
    last year, the field of most works and the best-cited work (equal ones: the smallest).

    Works are counted by author, field and number of citations before anything is sorted, so
    an author of very many works is a few counts by then.
    """
    current = latest_per_id(works.select("id", "updated_date", "authorships", "cited_by_count", "publication_date",
                                         "primary_topic"))
    listed = current.select(
        "id", "cited_by_count", F.year("publication_date").alias("year"), safe_name(F.col(FIELD)).alias("field"),
        F.col("authorships.author.id").alias("_ids"), F.posexplode("authorships.author").alias("_place", "author"))
    first = F.array_position("_ids", F.col("author.id")) == F.col("_place") + 1  # may be listed twice
    counts = keep(
        listed.where(F.col("author.id").isNotNull())
        .groupBy(F.col("author.id").alias("author_id"), "field", "cited_by_count")
        .agg(F.count_if(first).alias("works"), F.max("author.display_name").alias("name"), F.min("id").alias("id"),
             F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    cited = F.col("cited_by_count")
    totals = counts.groupBy("author_id").agg(
        F.max("name").alias("name"), F.sum("works").alias("works"), F.sum(cited * F.col("works")).alias("citations"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.min(F.struct((-cited).alias("least"), "id"))["id"].alias("top_work"))
    # With n works of c or more citations each, the index is at least the smaller of n and c.
    falling = Window.partitionBy("author_id").orderBy(F.desc("cited_by_count"))
    h_index = (counts.groupBy("author_id", "cited_by_count").agg(F.sum("works").alias("works"))
               .withColumn("_h", F.least(F.sum("works").over(falling), cited))
               .groupBy("author_id").agg(F.max("_h").alias("h_index")))
    fields = (counts.where(F.col("field").isNotNull()).groupBy("author_id", "field").agg(F.sum("works").alias("works"))
              .groupBy("author_id")
              .agg(F.min(F.struct((-F.col("works")).alias("least"), "field"))["field"].alias("main_field")))
    return totals.join(h_index, "author_id").join(fields, "author_id", "left").select(
        "author_id", "name", "works", "citations", "h_index", "first_year", "last_year", "main_field", "top_work")


def field_citation_flows(works: DataFrame) -> DataFrame:
    """Citations between the fields of current works, each as a share of what the citing field
    cites, and its affinity: that share against the cited field's share of all citations.

    Citations are counted by field and cited work before they meet the cited works, so a work
    that everyone cites is one row of each field by then.
    """
    current = latest_per_id(works.select("id", "updated_date", "referenced_works", "primary_topic"))
    fielded = keep(current.select("id", safe_name(F.col(FIELD)).alias("field"), "referenced_works")
                   .where(F.col("field").isNotNull()))
    cited = (fielded.select("id", F.col("field").alias("citing_field"),
                            F.explode(F.array_distinct("referenced_works")).alias("cited"))
             .where(F.col("cited") != F.col("id")).groupBy("citing_field", "cited").agg(F.count("*").alias("n")))
    flows = (cited.join(fielded.select(F.col("id").alias("cited"), F.col("field").alias("cited_field")), "cited")
             .groupBy("citing_field", "cited_field").agg(F.sum("n").alias("citations")))
    # A row for each pair of fields by now.
    total = lambda *of: F.sum("citations").over(Window.partitionBy(*of))
    share = F.col("citations") / total("citing_field")
    return flows.select("citing_field", "cited_field", "citations", share.alias("share"),
                        (share / (total("cited_field") / total(F.lit(1)))).alias("affinity"))


def highlight_outcomes(works: DataFrame, listing: DataFrame, date_from, date_to) -> DataFrame:
    """How well cited the highlights of past run dates are today, and which share of the other
    works of their domain and run they surpass (null without others, or if the highlight is no
    current work)."""
    run, group = landing.run_folder_date("path"), ["execution_date", "domain_id", "domain_name"]
    files = landing.live_files(listing.where(run.between(date_literal(date_from), date_literal(date_to))))
    landed = keep(landing.flatten_run_works(landing.parse_works(files.withColumn("_run", run), "_run"), run_col="_run")
                  .drop("referenced_works"))
    current = latest_per_id(works.select("id", "updated_date", "cited_by_count")).select("id", "cited_by_count")
    picks = positive_score(highlights_by_run(landed)).select(*group, F.col("openalex_url").alias("id"))
    picks = keep(picks.join(current, "id", "left"))
    others = landed.select(*group, F.col("openalex_url").alias("id")).distinct().join(current, "id").alias("o")
    # A run date has one pick for each domain.
    pick = F.broadcast(picks).alias("p")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"p.{c}")) for c in group]
    peers = (others.join(pick, [*same, F.col("o.id") != F.col("p.id")])
             .groupBy(*[F.col(f"p.{c}").alias(f"_{c}") for c in group])
             .agg(F.count("*").alias("peers"), F.avg((F.col("o.cited_by_count") < F.col("p.cited_by_count")).cast("int"))
                  .alias("better_than")))
    found = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return picks.join(peers, found, "left").select(
        *group, "id", "cited_by_count", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"), "better_than")
