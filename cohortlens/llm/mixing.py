"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times with a mean that is its
source's target share over its present share. The number comes from a hash of
the document, so it is the same in every run and needs no coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shared import written

#: A larger rate is drawn as the sum of equal parts of at most this mean, each of
#: which has no chance left of more than ``MOST_COPIES`` copies in 53 bits.
PART_MEAN, MOST_COPIES = 16.0, 64


def copies_up_to(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... copies."""
    first = F.exp(-mean)

    def more(held: Column, n: Column) -> Column:
        chance = held["chance"] * mean / n
        total = F.element_at(held["totals"], -1) + chance
        return F.struct(chance.alias("chance"), F.array_append(held["totals"], total).alias("totals"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_COPIES)), F.struct(first.alias("chance"), F.array(first).alias("totals")), more, lambda held: held["totals"])


def copies(totals: Column, parts: Column, *identity: Column) -> Column:
    """The number of copies at which the distribution passes a uniform number
    hashed from ``identity``, summed over the parts of the rate."""
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(*identity, part), 11).cast("double") * 2.0**-53
    passed = lambda part: F.size(F.filter(totals, lambda total: total <= uniform(part)))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + passed(part))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, source: str = "source", text: str = "text") -> DataFrame:
    """``source, rate``: how often a document of each source should appear.

    A source's size is its number of characters. ``weights`` are target shares
    and need not add up to 1; a source that they don't name has weight 0.
    Without ``weights`` a source weighs its size to the power of ``exponent``,
    which lifts small sources. The mix is as large as the input. Documents
    without a source form one of their own (named by the key ``""``).
    """
    sizes = docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in {"\0": 0.0, **weights}.items() for x in pair))[F.col("source")], F.lit(0.0))
    sizes = written(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    scale = float(total[0] or 0) / float(total[1] or 1)
    return sizes.select("source", (F.col("weight") / F.col("size") * scale).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with every row repeated by its source's rate, in random order.

    All columns stay. Rows that agree in ``key`` and source are repeated alike,
    also where the key is null. A source that ``rates`` lacks is left out, as
    one of rate 0 is. An empty table stays empty.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int")
    drawn = rates.where("rate > 0").select(
        F.col("source").alias("__source"), parts.alias("__parts"), copies_up_to(F.col("rate") / parts).alias("__upto")
    )
    # Spark knows the size of a written table, and sends a small one to every task.
    drawn = written(drawn, "source-rates")
    identity = [F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(F.col(source), F.lit(""))]
    times = copies(F.col("__upto"), F.col("__parts"), *identity, F.lit(seed))
    repeated = (
        docs.join(drawn, F.coalesce(F.col(source), F.lit("")) == F.col("__source"))
        .withColumn("__times", times).where("__times > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
        .withColumn("__order", F.xxhash64(*identity, "__copy", F.lit(~seed)))
    )
    return repeated.repartition("__order").sortWithinPartitions("__order").select(*docs.columns)
