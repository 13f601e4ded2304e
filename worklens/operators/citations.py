"""The citation graph between current works: how influential each one is, and which ones are
cited together.

Works are numbered in the order of their ids, so that links are pairs of numbers and the
order of ids is kept.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.operators.versions import latest_per_id
from worklens.session import keep

# A work passes on this share of its influence to the works that it cites.
PASSED_ON = 0.85
# How far a work's influence may be from the exact solution, as a share of it.
TOLERANCE = 0.0005
# Rounds that look ahead. After them plain rounds follow, which always come to an end.
LEAPS = (4, 8)
# Reference lists are cut into runs of this length, and runs are paired with each other.
RUN_LENGTH = 64
# Works with more than one in HOT_SHARE of all links are hot; so there are fewer than HOT_SHARE.
HOT_SHARE = 1000
# About so many pairs of works are counted in one task.
PAIRS_AT_ONCE = 2_000_000


def number_works(works: DataFrame) -> DataFrame:
    """(id, n) of every work; numbers rise with the ids but leave gaps."""
    ids = works.where(F.col("id").isNotNull()).select("id").distinct().orderBy("id")
    return keep(ids.withColumn("n", F.monotonically_increasing_id()))


def links(works: DataFrame, numbers: DataFrame) -> DataFrame:
    """(source, target): the current works that each current work lists, each once. A few
    list themselves."""
    current = latest_per_id(works.select("id", "updated_date", "referenced_works"))
    cited = (current.join(numbers, "id")
             .select(F.col("n").alias("source"), F.explode(F.array_distinct("referenced_works")).alias("id")))
    return cited.join(numbers, "id").select("source", F.col("n").alias("target"))


def influence(works: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(id, influence, cited_by) of every current work.

    A work has a base influence and a share of that of each work that cites it; what works
    without links would pass on goes to all alike. As that part is the same for every work, it
    only scales the result: the loop leaves it out, and the average of 1 brings it back.

    Each work has a ``sum`` and a ``rest`` that is not in it yet; at first, the rest is the base
    influence of 1. A round adds the rests to the sums and passes their shares on, as new rests.
    Rests below half of ``tolerance`` stay where they are: with such a share of each work's base
    still to come, no sum is further than this share from the exact one, and nor is the average.
    """
    numbers = number_works(works)
    pairs = keep(links(works, numbers).where("source <> target"))
    # Lists of links stay in place by source, so that rounds only move what is passed on.
    places = int(works.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cited = (pairs.repartition(places, "source").groupBy("source").agg(F.collect_list("target").alias("targets"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    cited.count()
    waits = F.abs("rest") > tolerance / 2
    state = numbers.select("n", F.lit(0.0).alias("sum"), F.lit(1.0).alias("rest"))
    before = None
    for number in count():
        total = state.agg(F.sum(F.when(waits, F.abs("rest")))).first()[0]
        if total is None:
            break
        # When all rests shrink alike, what they will still add up to is known.
        shrinks = total / before if number in LEAPS else 0
        step = F.when(waits, F.col("rest") / (1 - min(shrinks, PASSED_ON))).otherwise(0.0)
        before = total
        state = state.withColumn("step", step)
        passed = (cited.join(state.where("step <> 0"), F.col("source") == F.col("n"))
                  .select(F.explode("targets").alias("n"), F.lit(0.0).alias("sum"),
                          (F.col("step") * PASSED_ON / F.size("targets")).alias("rest")))
        state = keep(state.select("n", (F.col("sum") + F.col("step")).alias("sum"), (F.col("rest") - F.col("step")).alias("rest"))
                     .union(passed).groupBy("n").agg(F.sum("sum").alias("sum"), F.sum("rest").alias("rest")))
    cited.unpersist()
    # No work has less than the base.
    sums = state.select("n", F.greatest("sum", F.lit(1.0)).alias("sum"))
    mean = sums.agg(F.avg("sum")).first()[0]
    cited_by = pairs.groupBy(F.col("target").alias("n")).agg(F.count("*").alias("cited_by"))
    return (numbers.join(sums, "n").join(cited_by, "n", "left")
            .select("id", F.greatest(F.col("sum") / F.lit(mean), F.lit(1 - PASSED_ON)).alias("influence"),
                    F.coalesce("cited_by", F.lit(0)).cast("long").alias("cited_by")))


def cited_together(pairs: DataFrame) -> DataFrame:
    """(a, b, cited_together), both ways round: in how many lists of ``pairs``, which has source
    and target, two different works occur.

    Each work gets the lists that it is in, as a whole, and only there they become pairs, which
    are counted where they are. Works with a large share of all links would be a burden there:
    their pairs are counted in every task and then by both works. A long list is cut into runs,
    and each two runs are a row of their own that any task can take.
    """
    of_list = Window.partitionBy("source")
    run = F.floor((F.row_number().over(of_list.orderBy("target")) - 1) / RUN_LENGTH)
    runs = keep(pairs.withColumns({"run": run, "size": F.count("*").over(of_list)}).groupBy("source", "size", "run")
                .agg(F.sort_array(F.collect_list("target")).alias("targets")))
    long = runs.where(F.col("size") > RUN_LENGTH)
    others = long.select("source", F.col("run").alias("other_run"), F.col("targets").alias("others"))
    spread = (long.join(others, "source").repartition(F.xxhash64("source", "run", "other_run"))
              .select("targets", "others"))
    whole = runs.where(F.col("size") <= RUN_LENGTH).select("targets", F.col("targets").alias("others"))
    lists = whole.union(spread).select(F.explode("targets").alias("a"), "others")

    length = F.size("targets")
    n_links, n_pairs = runs.agg(F.sum(length), F.sum(length * F.col("size"))).first()
    hot = keep(runs.select(F.explode("targets").alias("a")).groupBy("a").agg(F.count("*").alias("links"))
               .where(F.col("links") * HOT_SHARE > (n_links or 0)).select("a"))
    places = max(pairs.sparkSession.sparkContext.defaultParallelism, (n_pairs or 0) // PAIRS_AT_ONCE + 1)
    at_home = lists.join(F.broadcast(hot), "a", "left_anti").repartition(places, "a")
    counts = [some.select("a", F.explode("others").alias("b")).where("a <> b")
              .groupBy("a", "b").agg(F.count("*").alias("cited_together"))
              for some in (at_home, lists.join(F.broadcast(hot), "a"))]
    return counts[0].union(counts[1])


def related_works(works: DataFrame, k: int = 5) -> DataFrame:
    """(id, rank, related_id, title, cited_together): for every current work, the ``k`` works
    that most current works cite together with it, equal ones by id."""
    numbers = number_works(works)
    order = Window.partitionBy("a").orderBy(F.desc("cited_together"), "b")
    best = (cited_together(links(works, numbers))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    titles = (latest_per_id(works.select("id", "updated_date", "display_name")).join(numbers, "id")
              .select(F.col("n").alias("b"), F.col("id").alias("related_id"), F.col("display_name").alias("title")))
    return (best.join(numbers, F.col("a") == F.col("n")).join(titles, "b")
            .select("id", "rank", "related_id", "title", "cited_together"))
