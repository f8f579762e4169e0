"""Interleaving sources in target proportions by Pfair scheduling. Built-in functions only.

Each source's documents are shuffled, laid end to end and cut into blocks of equal size. The mix is
a row of slots that take one block each. Block ``i`` of a source with share ``w`` is released at
slot ``floor(i / w)`` and due before slot ``ceil((i + 1) / w)``, and every slot goes to the released
block with the earliest deadline (Baruah, Cohen, Plaxton and Varvel, 1996). After any number of
slots, each source is then less than one block from its share.

With whole-number weights the schedule repeats after as many slots as they add up to. Only that one
period is worked out in sequence; all blocks find their slots in it by a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.shuffles import ROW_KEY, wrap_rows_with_key, row_key, materialize
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.running import with_running_aggregates

# The most that the weights may add up to. It bounds the period, which is broadcast.
MAX_PERIOD = 50_000


def document_size() -> Column:
    """A document's share of its source: its characters, and one for the separator after it."""
    return zeroifnull(F.length("text")).cast("long") + 1


def damped_weights(
    docs: DataFrame, exponent: float = 0.5, resolution: int = 2000
) -> DataFrame:
    """A ``weight`` and a ``target`` size per ``source`` that keep large sources from dominating.

    A source of ``r`` times the mean size aims at ``r ** exponent`` times the mean, and one below
    the mean at its own size. Weights are the targets' shares in parts of ``resolution``, rounded
    up.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(document_size()).alias("size"))
    )
    mean = sizes.agg(avg("size")).scalar()
    damped = ceil(mean * F.pow(col("size") / mean, exponent))
    targets = sizes.select("source", least("size", damped).alias("target"))
    parts = ceil(resolution * col("target") / targets.agg(F.sum("target")).scalar())
    return targets.withColumn("weight", parts)


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame,
    mix_size: int | None = None,
    block_size: int = 4096,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Place every document in the mix: one row per document, ``epoch`` and ``block`` it lies in.

    ``weights`` has a whole-number ``weight`` per ``source``. Characters ``start`` to ``end`` of the
    document go to ``position`` in the mix, in the ``slot`` that lies between the block's
    ``release`` and ``deadline``. Each source is gone through ``epochs`` times. ``in_mix`` marks
    each source's share of ``mix_size`` characters, rounded up to whole blocks; a source that runs
    out leaves its slots empty. By default the mix ends where the first source runs out.

    A null source is a source like any other. Sources without a positive weight get null slots and
    are not in the mix. A null or empty text takes the room of its separator, and a long one spans
    many blocks. Every row is placed, also with a null or repeated id. Equal deadlines go to the
    source that sorts first. An empty table gives an empty result.
    """
    period = _build_period_schedule(weights)
    blocks = _split_into_blocks(docs, block_size, epochs, seed)
    shares = period.filter("turn = 0").select("source", "weight", "period")
    weighted = join_null_safe(blocks, broadcast(shares), ["source"], "left")
    placed = join_null_safe(
        weighted.withColumn("turn", expr("block % weight")),
        broadcast(period.select("source", "turn", "phase", "next_phase")),
        ["source", "turn"],
        "left",
    ).withColumn("slot", expr("(block div weight) * period + phase"))

    if mix_size is None:
        first_unfilled = F.max(expr("slot - phase + next_phase")).alias("slot")
        n_slots = (
            placed.groupBy("source").agg(first_unfilled).agg(F.min("slot")).scalar()
        )
        in_mix = col("slot") < n_slots
    else:
        in_mix = col("block") * block_size < expr("weight / period") * mix_size
    return placed.select(
        "doc_id",
        "source",
        expr("weight / period").alias("share"),
        "epoch",
        "start",
        "end",
        "block",
        expr("(block * period) div weight").alias("release"),
        expr("((block + 1) * period + weight - 1) div weight").alias("deadline"),
        "slot",
        (col("slot") * block_size + col("place")).alias("position"),
        coalesce(in_mix, lit(False)).alias("in_mix"),
        *ROW_KEY,
    )


def build_damped_schedule(docs: DataFrame, **options) -> DataFrame:
    """``schedule_sources`` under ``options``, for the weights and size of ``damped_weights``."""
    weights = materialize(damped_weights(docs))
    reaches_every_target = expr("ceil(max(target / weight) * sum(weight))")
    mix_size = weights.agg(zeroifnull(reaches_every_target)).first()[0]
    return schedule_sources(docs, weights, mix_size, **options)


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The documents that begin inside the mix, whole, in its order and as often as it has them."""
    key = struct(*ROW_KEY, "source").alias("key")
    beginnings = schedule.filter("in_mix AND start = 0").select(key, "position")
    rows = wrap_rows_with_key(docs, "source").dropDuplicates(["key"])
    return rows.join(beginnings, "key").orderBy("position").select("row.*")


def _split_into_blocks(
    docs: DataFrame, block_size: int, epochs: int, seed: int
) -> DataFrame:
    passes = docs.select(
        "doc_id",
        "source",
        *row_key(),
        document_size().alias("size"),
        explode(sequence(lit(1), lit(epochs), lit(1))).alias("epoch"),
    )
    order = ["epoch", xxhash64(lit(seed), "epoch", *ROW_KEY), *ROW_KEY]
    laid_out = with_running_aggregates(
        passes, order, within=["source"], sums={"offset": col("size")}
    )
    spanned = f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
    block_start = col("block") * block_size - col("offset")
    return laid_out.withColumn("block", explode(expr(spanned))).withColumns(
        {
            "start": greatest(block_start, lit(0)),
            "end": least(block_start + block_size, "size"),
            "place": greatest(-block_start, lit(0)),
        }
    )


def _build_period_schedule(weights: DataFrame) -> DataFrame:
    """For each ``turn`` of a source in the period, its slot (``phase``) and the one after it."""
    if dict(weights.dtypes)["weight"] not in ("tinyint", "smallint", "int", "bigint"):
        raise TypeError("Weights must be whole numbers, such as parts in a thousand")
    weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    length = weights.agg(zeroifnull(F.sum("weight"))).first()[0]
    if length > MAX_PERIOD:
        raise ValueError(
            f"The weights add up to {length}; scale them to at most {MAX_PERIOD}"
        )

    sources = weights.agg(
        sort_array(collect_list(struct("source", "weight"))).alias("all")
    )
    sources = sources.filter(size("all") > 0).selectExpr("all.source", "all.weight")
    winners = posexplode(_earliest_deadline_first(col("weight"), length))
    turns = Window.partitionBy("winner").orderBy("phase")
    following = coalesce(lead("phase").over(turns), first("phase").over(turns) + length)
    return materialize(
        sources.select("*", winners.alias("phase", "winner"))
        .selectExpr(
            "source[winner] AS source", "weight[winner] AS weight", "winner", "phase"
        )
        .withColumns(
            {
                "period": lit(length),
                "turn": (row_number().over(turns) - 1).cast("long"),
                "next_phase": following,
            }
        )
    )


def _earliest_deadline_first(weights: Column, period: int) -> Column:
    """For each slot of one period, the index of the weight whose block runs in it."""

    def fill(state: Column, slot: Column) -> Column:
        def bid(done: Column, index: Column) -> Column:
            released = done * period < (slot + 1) * weights[index]
            deadline = ceil((done + 1) * period / weights[index])
            return when(
                released, struct(deadline.alias("deadline"), index.alias("index"))
            )

        def award(winner: Column) -> Column:
            done = transform(
                state["done"], lambda n, index: n + (index == winner).cast("long")
            )
            winners = concat(state["winners"], array(winner))
            return struct(done.alias("done"), winners.alias("winners"))

        earliest = array_min(transform(state["done"], bid))["index"]
        return transform(array(earliest), award)[0]

    nothing_done = struct(
        array_repeat(lit(0).cast("long"), size(weights)).alias("done"),
        array().cast("array<int>").alias("winners"),
    )
    return aggregate(sequence(lit(0), lit(period - 1)), nothing_done, fill)["winners"]
