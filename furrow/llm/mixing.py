"""Mix sources to target weights by pivotal rounding, with built-in functions only.

A source's target fixes how often each of its documents should appear on average, say 1.4 times. Tossing a coin per
document would miss the target by the noise of its longest documents. The pivotal method (Deville and Tillé, 1998)
instead lets two undecided documents duel: probability moves from one to the other until one of them is at 0 or 1.
Every duel keeps both documents' expected copies and the pair's words, so only a source's last undecided document
can miss the target. That one goes to whichever side is nearer, so the miss is at most half its size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from furrow.functions.columns import floor_div, let
from furrow.llm.frames import broadcast_if_small, nest, unnest
from furrow.llm.words import extract_words
from furrow.operators.joins import lookup_join
from furrow.operators.running import count, total, with_running_aggregates
from furrow.session import materialize


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """A `weight` for each `source`: `pattern` over and over, along the sources in code point order with null last."""
    sources = materialize(docs.select("source").distinct())
    placed = with_running_aggregates(
        sources, [], [isnull("source"), "source"], {"place": count()}
    )
    turn = pmod(col("place") - 1, lit(len(pattern))).cast("int")
    return placed.select(
        "source", get(lit([float(weight) for weight in pattern]), turn).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    most_copies: int = 3,
    fan_in: int = 96,
    seed: int = 0
) -> DataFrame:
    """Decide how many `copies` of each document (`doc_id`, `source`, `text`) the mix takes.

    The sources share `budget` times all words by their `weights` (`source`, `weight`). No target exceeds
    `most_copies` times its source's words; the excess is shared again among the others. Returns `doc_id`, `source`,
    `size` in words, `source_size`, `target` and `copies`, which depend on the rows and `seed` but not on partitioning.

    Null is a source and an id like any other. Rows that agree in both are one document whose size is their sum.
    Documents without words, and sources without a positive weight, get no copies. Duels take place in groups of
    about `fan_in` documents, so a source of any size is spread over the cluster.
    """
    if fan_in < 2:
        raise ValueError("a duel takes two documents, so fan_in must be at least 2")
    sizes = materialize(
        docs.groupBy(_source_key(), "doc_id").agg(
            F.sum(size(extract_words("text"))).alias("size")
        )
    )
    targets = materialize(_compute_source_targets(sizes, weights, budget, most_copies))
    rate = when(
        col("size") > 0, least(col("target") / col("source_size"), lit(most_copies))
    ).otherwise(0)
    leaves = ceil(col("documents") / fan_in)
    entrants = lookup_join(sizes, targets, ["key"]).select(
        "key",
        pmod(xxhash64("doc_id", lit(seed)), leaves).alias("group"),
        "doc_id",
        "size",
        floor(rate).alias("copies"),
        ((rate - floor(rate)) * col("size")).alias("mass"),
    )
    decided = _run_pivotal_sampling(
        entrants, targets.agg(F.max(leaves)).first()[0] or 1, fan_in, seed
    )
    planned = lookup_join(decided, targets, ["key"])
    return planned.select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        col("copies").cast("int"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as often as `plan` says, with exactly its own columns."""
    identity = struct("doc_id", "source")
    taken = plan.filter(col("copies") > 0).select(identity.alias("identity"), "copies")
    matched = nest(docs, identity=identity).join(broadcast_if_small(taken), "identity")
    return unnest(matched.withColumn("copy", explode(sequence(lit(1), "copies"))))


def _source_key() -> Column:
    """Inside a struct, a null source joins like any other."""
    return struct("source").alias("key")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, most_copies: int
) -> DataFrame:
    """Each source's `source_size`, `documents` and `target`.

    Sources reach their ceiling in the order of ceiling per weight. Taking those before a given source as full leaves
    a number of words per unit of weight for the rest, and the greatest such number is the one that fits the budget.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(weights, "key", "left")
        .withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "ceiling": col("source_size") * most_copies,
            }
        )
    )
    all_words, all_weight = (
        value or 0
        for value in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    filling = with_running_aggregates(
        sources.filter(col("weight") > 0),
        [],
        [col("ceiling") / col("weight"), "key"],
        {
            "full_words": total("ceiling").before(),
            "full_weight": total("weight").before(),
        },
    )
    left = try_divide(
        budget * all_words - zeroifnull("full_words"),
        all_weight - zeroifnull("full_weight"),
    )
    words_per_weight = filling.agg(F.max(left)).first()[0] or 0.0
    target = least(col("ceiling").cast("double"), col("weight") * words_per_weight)
    return sources.select("key", "source_size", "documents", target.alias("target"))


def _run_pivotal_sampling(
    entrants: DataFrame, groups: int, fan_in: int, seed: int
) -> DataFrame:
    """Settle the `copies` of all entrants, whose `mass` is the chance of one more copy times their size.

    Each group leaves one document undecided, and the survivors of `fan_in` groups form a group of the next level.
    """
    settled = [entrants.filter(col("mass") == 0)]
    entrants = entrants.filter(col("mass") > 0)
    while True:
        level = materialize(
            _sample_within_groups(entrants, struct(lit(seed), lit(len(settled))))
        )
        settled.append(level.filter(col("mass").isNull()))
        entrants = level.filter(col("mass").isNotNull()).withColumn(
            "group", floor_div("group", fan_in)
        )
        if groups == 1:
            break
        groups = -(-groups // fan_in)
    nearest = col("copies") + (2 * col("mass") >= col("size")).cast("long")
    return reduce(
        DataFrame.unionByName, settled, entrants.withColumn("copies", nearest)
    )


def _sample_within_groups(entrants: DataFrame, salt: Column) -> DataFrame:
    """Let each group's documents duel in turn. The decided ones come back with a null `mass`.

    The longest go first, while enough short ones remain to make up for them, so the survivor tends to be short.
    """

    def challenge(state: Column, challenger: Column) -> Column:
        duel = _pivotal_step(
            state["survivor"],
            challenger,
            _deterministic_uniform(salt, col("key"), challenger["doc_id"]),
        )
        return let(
            duel,
            lambda outcome: _sampling_state(
                outcome["survivor"], concat(state["decided"], outcome["decided"])
            ),
        )

    members = sort_array(
        collect_list(struct("size", "doc_id", "copies", "mass")), asc=False
    )
    start = _sampling_state(col("members")[0], F.slice("members", 1, 0))
    played = aggregate(
        F.slice("members", 2, size("members")),
        start,
        challenge,
        lambda state: array_append(state["decided"], state["survivor"]),
    )
    return (
        entrants.groupBy("key", "group")
        .agg(members.alias("members"))
        .select("key", "group", inline(played))
    )


def _pivotal_step(first: Column, second: Column, draw: Column) -> Column:
    """Pour the two masses into one of the documents, chosen so that each keeps its mass on average."""
    both = first["mass"] + second["mass"]

    def filling(winner: Column, loser: Column) -> Column:
        overflows = _sampling_state(
            loser.withField("mass", both - winner["size"]),
            array(_finalize_copies(winner, 1)),
        )
        falls_short = _sampling_state(
            winner.withField("mass", both), array(_finalize_copies(loser, 0))
        )
        return when(both >= winner["size"], overflows).otherwise(falls_short)

    as_loser = greatest(both - second["size"], lit(0.0))
    as_winner = least(both, first["size"])
    first_wins = draw * (as_winner - as_loser) < first["mass"] - as_loser
    return when(first_wins, filling(first, second)).otherwise(filling(second, first))


def _finalize_copies(document: Column, more_copies: int) -> Column:
    return document.withField("copies", document["copies"] + more_copies).withField(
        "mass", lit(None).cast("double")
    )


def _sampling_state(survivor: Column, decided: Column) -> Column:
    return struct(survivor.alias("survivor"), decided.alias("decided"))


def _deterministic_uniform(*values: Column) -> Column:
    """A number from 0 up to 1 that depends on `values` alone, so that a retried task draws it again."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)
