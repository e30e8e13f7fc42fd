"""Mix sources to target weights by hierarchical budgeting, with built-in functions only.

Documents hang in a tree of domain, language and source. A node can supply its tokens
``max_epochs`` times. The budget flows down the tree: siblings divide their parent's share by
weight, and what one cannot supply goes to the others. Only what a whole subtree cannot supply is
left for the subtrees beside it. Each leaf then reads its documents epoch after epoch, each epoch
in its own seeded order, until its budget is spent.

Only token counts are shuffled to make the choice, and no leaf, however large, is sorted in one
task. The tree itself is a table, so it may have any number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.llm.corpus import words
from tripmart.operators.joins import choose_join, join_on, lookup
from tripmart.operators.ordering import sum_before, with_running
from tripmart.session import materialize, shuffle_partitions

LEVELS = ("domain", "lang", "source")
# Weights are whole millionths, so that budgets are exact and do not depend on the order of sums.
_WEIGHT_UNITS = 1_000_000
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixtureConfig:
    """The wanted mix.

    ``weights`` gives, for each of ``LEVELS``, the weight of a name among its siblings. Names that
    are null or not listed weigh 1, and a weight of 0 leaves the subtree out. ``domains`` gives the
    domain of a source, and the other sources are in ``default_domain``. The budget is ``tokens``
    or, without that, as many as the corpus has.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := self.weights.keys() - LEVELS:
            raise ValueError(
                f"The tree has the levels {LEVELS}, not {sorted(unknown)}."
            )
        amounts = chain(
            [self.tokens or 0], *(level.values() for level in self.weights.values())
        )
        if self.max_epochs < 1 or min(amounts) < 0:
            raise ValueError(
                "A mixture needs an epoch, and no negative weight or budget."
            )


def select_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """One row for each time a document of ``docs`` (doc_id, text, lang, source) is drawn.

    The columns are doc_id, domain, lang, source, ``n_tokens`` (its words), ``epoch`` (from 0),
    ``token_offset`` in its leaf's stream, and ``leaf_budget``. A document is drawn if it starts
    within the budget, so a leaf overshoots by less than one document.

    Null and empty texts have no tokens and are never drawn. A null language or source is a node of
    its own, and null ids pass through. Rows that repeat all four columns are one document. Ties in
    the seeded order go by id. Other columns are ignored.
    """
    return _sample_documents(docs, mixture).select(
        "key.doc_id", *LEVELS, "n_tokens", "epoch", "token_offset", "leaf_budget"
    )


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The rows of ``docs``, once for each draw of :func:`select_mixture`, with its ``epoch``.

    A column of that name is replaced, and all others are kept.
    """
    draws = _sample_documents(docs, mixture).select("key", "epoch")
    same_document = Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("doc")))
    once = (
        docs.select(_document_key().alias("key"), F.struct("*").alias("doc"))
        .withColumn("copy", F.row_number().over(same_document))
        .filter("copy = 1")
    )
    with_epoch = F.col("doc").withField("epoch", F.col("epoch")).alias("doc")
    return once.join(draws.hint("merge"), "key").select(with_epoch).select("doc.*")


def allocate_leaf_budgets(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The ``capacity`` and ``budget`` of ``leaves`` (domain, lang, source, tokens) in the mix.

    The budgets add up to exactly the mixture's, or to the whole capacity if that is less.
    """
    leaves = materialize(leaves)
    # No level of the tree is larger than its leaves, so one measurement serves all joins.
    join = choose_join(leaves)
    weighted = F.least(*[_lookup_weight(mixture, level) for level in LEVELS]) > 0
    capacity = F.sum(F.when(weighted, F.col("tokens") * mixture.max_epochs)).alias(
        "capacity"
    )
    wanted = F.sum("tokens") if mixture.tokens is None else F.lit(mixture.tokens)
    rooted = leaves.withColumn("root", F.lit(0))
    budgets = rooted.groupBy("root").agg(
        capacity, F.least(wanted, capacity).alias("budget")
    )

    path = ["root"]
    for level in LEVELS:
        nodes = rooted.groupBy(*path, level).agg(capacity).filter("capacity > 0")
        spare = budgets.select(*path, F.expr("capacity - budget AS spare"))
        nodes = nodes.withColumn("weight", _lookup_weight(mixture, level))
        nodes = materialize(join(nodes, spare, path, null_safe=True))
        ranked = _flag_unsaturated_nodes(nodes, path, level)
        pools = (
            ranked.filter("open")
            .groupBy(*path)
            .agg(
                F.max("pool").alias("shared"),
                F.max("weight_so_far").alias("open_weight"),
            )
        )
        # Rounding the running total, not each share, makes the shares add up.
        share = "shared * weight_so_far DIV open_weight - shared * weight_before DIV open_weight"
        budgets = join(ranked, pools, path, "left", null_safe=True).select(
            *path, level, "capacity", F.expr(f"if(open, {share}, capacity) AS budget")
        )
        path.append(level)
    return materialize(budgets.drop("root"))


def _flag_unsaturated_nodes(
    nodes: DataFrame, parent: Sequence[str], level: str
) -> DataFrame:
    """Tell which nodes are ``open``: able to supply more than their share of the parent's budget.

    Siblings line up by falling capacity per weight. If all behind a node give what they have, the
    ``pool`` is left for it and those ahead. It is open if its share of that is within its capacity.
    """
    ranked = with_running(
        nodes,
        parent,
        [F.desc(F.col("capacity") / F.col("weight")), level],
        weight_before=sum_before("weight"),
        capacity_before=sum_before("capacity"),
    ).withColumns(
        {
            "weight_so_far": F.expr("weight_before + weight"),
            "pool": F.expr(
                "CAST(capacity_before + capacity - spare AS decimal(19, 0))"
            ),
        }
    )
    is_open = F.expr("pool * weight < CAST(capacity AS decimal(19, 0)) * weight_so_far")
    return materialize(ranked.withColumn("open", is_open))


def _sample_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sized = materialize(
        docs.select(
            _document_key().alias("key"),
            _map_values("source", mixture.domains, mixture.default_domain).alias(
                "domain"
            ),
            F.size(words("text")).cast("long").alias("n_tokens"),
        ).distinct()
    )
    sized = sized.filter("n_tokens > 0").select("*", "key.lang", "key.source")
    budgets = allocate_leaf_budgets(
        sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    budgets = budgets.filter("budget > 0").select(
        *LEVELS,
        F.col("budget").alias("leaf_budget"),
        F.expr(f"capacity DIV {mixture.max_epochs} AS leaf_tokens"),
    )

    # The leading bits of the seeded order cut each epoch of a leaf into ranges, the more the larger
    # its share of all tokens.
    all_ranges = shuffle_partitions(docs.sparkSession) * _RANGES_PER_PARTITION
    share = F.col("leaf_tokens") / budgets.select(F.sum("leaf_tokens")).scalar()
    range_no = F.shiftright(F.shiftright("turn", 33) * F.ceil(share * all_ranges), 31)
    stream = (
        lookup(sized, budgets, LEVELS, null_safe=True)
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0, int((leaf_budget - 1) DIV leaf_tokens)))"),
        )
        .withColumn("turn", F.xxhash64(F.lit(mixture.seed), "epoch", "key"))
        .withColumn("range", F.struct(*LEVELS, "epoch", range_no.alias("n")))
    )
    earlier_ranges = Window.partitionBy(F.col("range").dropFields("n")).orderBy(
        "range.n"
    )
    range_offsets = (
        stream.groupBy("range")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("range", _sum_preceding_tokens(earlier_ranges).alias("range_offset"))
    )
    in_range = _sum_preceding_tokens(Window.partitionBy("range").orderBy("turn", "key"))
    return (
        join_on(stream, range_offsets.hint("merge"), ["range"])
        .withColumn(
            "token_offset", F.expr("epoch * leaf_tokens + range_offset") + in_range
        )
        .filter("token_offset < leaf_budget")
    )


def _sum_preceding_tokens(order: WindowSpec) -> Column:
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("n_tokens").over(so_far) - F.col("n_tokens")


def _document_key() -> Column:
    stored_type = "struct<doc_id: long, text_hash: long, lang: string, source: string>"
    return F.struct("doc_id", F.xxhash64("text"), "lang", "source").cast(stored_type)


def _lookup_weight(mixture: MixtureConfig, level: str) -> Column:
    weights = mixture.weights.get(level, {})
    units = {name: round(weight * _WEIGHT_UNITS) for name, weight in weights.items()}
    return _map_values(level, units, _WEIGHT_UNITS).cast("long")


def _map_values(
    column: str, values: Mapping[str, str | int], default: str | int
) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*map(F.lit, chain.from_iterable(values.items())))
    return F.coalesce(table[F.col(column)], F.lit(default))
