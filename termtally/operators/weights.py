"""Join terms to their per-class weights and sum the weights per document.

A term's weights for all classes are stored in one row, so each occurrence is joined once rather than once per class.
With few classes, the weights are a dense array, summed per slot (class index) in generated code. With many, they are a
sparse map of the classes that contain the term, and only those entries are summed.

The vocabulary grows with the corpus, so it is broadcast only within a byte budget. Above the budget it is split:
the most frequent terms, which are the hot keys and cover nearly all occurrences, are still broadcast as the *head*.
Terms not found there fall back to a shuffle join with the remaining rare terms, the *tail*. Both strategies return the
same rows, and both scan and tokenize the documents once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from termtally.functions.numeric import constant
from termtally.operators.classes import Classes
from termtally.sources.scratch import materialize
from termtally.sources.tables import create_literal_df

BROADCAST_BYTES_SETTING = "spark.termtally.broadcastBytes"
DENSE_CLASSES_SETTING = "spark.termtally.maxDenseClasses"
ROW_OVERHEAD_BYTES = 64
JOIN_COLUMNS = (
    "weights",
    "tail_route",
    "tail_values",
    "head_key",
    "head_sums",
    "missed_term",
    "n_missed",
)

_DEFAULT_BROADCAST_BYTES = 256 << 20
_DEFAULT_BROADCAST_HEAP_SHARE = 1 / 16
_DEFAULT_DENSE_CLASSES = 64


def _broadcast_budget(spark: SparkSession) -> float:
    configured = spark.conf.get(BROADCAST_BYTES_SETTING, None)
    if configured is not None:
        return int(configured)
    return min(
        _DEFAULT_BROADCAST_BYTES,
        spark._jvm.Runtime.getRuntime().maxMemory() * _DEFAULT_BROADCAST_HEAP_SHARE,
    )


def _is_dense(spark: SparkSession, n_classes: int) -> bool:
    return n_classes <= int(
        spark.conf.get(DENSE_CLASSES_SETTING, str(_DEFAULT_DENSE_CLASSES))
    )


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array literal indexed by slot."""
    return constant(list(labels), "array<string>")


def slot_of(labels: Sequence[str], label: Column) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or -1 if it is not found."""
    return (F.array_position(label_array(labels), label) - 1).cast("int")


def class_weight_at(slot: Column) -> Column:
    """Return one class's weight from a :meth:`WeightTable.attach` row, or 0 if the term is unseen in that class."""
    return F.coalesce(F.col("weights")[slot], F.lit(0.0))


def term_vectors(
    df: DataFrame, classes: Classes, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``(label, term, n, weight)`` rows to ``term, weights, frequency``, keeping per-term ``attributes``."""
    spark, labels = df.sparkSession, classes.labels
    if _is_dense(spark, len(labels)):
        df = df.withColumn("slot", slot_of(labels, F.col("label")))
        sums = (f"sum(if(slot = {slot}, weight, 0d))" for slot in range(len(labels)))
        weights = F.expr(f"cast(array({', '.join(sums)}) AS array<double>)")
    else:
        slots = create_literal_df(
            spark, F.posexplode(label_array(labels)).alias("slot", "label")
        )
        df = df.join(F.broadcast(slots), "label")
        weights = F.map_from_entries(F.collect_list(F.struct("slot", "weight")))
    frequency = F.sum(F.col("n").cast("double"))
    return df.groupBy(*_keys(df), *attributes).agg(
        weights.alias("weights"), frequency.alias("frequency")
    )


@dataclass(frozen=True)
class WeightTable:
    """``weights`` keyed by ``term``, plus ``version`` for multiple models. ``head`` fits the broadcast budget."""

    head: DataFrame
    tail: DataFrame | None = None

    @classmethod
    def from_cells(
        cls,
        counts: DataFrame,
        classes: Classes,
        weight: Column,
        attributes: Sequence[str] = (),
    ) -> Self:
        """Build a table by evaluating ``weight`` on the ``(label, term, n)`` rows that ``classes`` describes."""
        vectors = term_vectors(
            counts.withColumn("weight", weight.cast("double")), classes, attributes
        )
        vector_bytes = (
            8 * len(classes.labels)
            if _is_dense(counts.sparkSession, len(classes.labels))
            else 16
        )
        # In the worst case no two classes share a term, so every (label, term) pair becomes its own row.
        max_bytes = sum(
            c.term_bytes + c.vocab_size * (vector_bytes + ROW_OVERHEAD_BYTES)
            for c in classes.stats
        )
        return cls.from_vectors(vectors, max_bytes)

    @classmethod
    def from_vectors(cls, vectors: DataFrame, max_bytes: float) -> Self:
        """Build a table from ``(term, weights, frequency)`` rows whose total size is at most ``max_bytes``.

        If that bound exceeds the broadcast budget, the terms are bucketed into roughly a hundred frequency bands and
        the actual size of each is measured. The head takes as many bands as fit, most frequent first.
        """
        budget = _broadcast_budget(vectors.sparkSession)
        if max_bytes <= budget:
            return cls(vectors.drop("frequency"))
        vectors = materialize(
            vectors.withColumn("band", F.floor(4 * F.log1p("frequency"))).drop(
                "frequency"
            )
        )
        slot_bytes = (
            16 if isinstance(vectors.schema["weights"].dataType, MapType) else 8
        )
        row_bytes = (
            F.octet_length(F.col("term").cast("string"))
            + F.size("weights") * slot_bytes
            + ROW_OVERHEAD_BYTES
        )
        for band, n_bytes in sorted(
            vectors.groupBy("band").agg(F.sum(row_bytes)).collect(), reverse=True
        ):
            budget -= n_bytes
            if budget < 0:
                is_frequent = F.col("band") > band
                return cls(
                    vectors.filter(is_frequent).drop("band"),
                    vectors.filter(~is_frequent).drop("band"),
                )
        return cls(vectors.drop("band"))

    def attach(self, terms: DataFrame, shuffled_by: str | None = None) -> DataFrame:
        """Left join ``weights`` and the attributes onto ``terms``. They are null where the term is null or unknown.

        With a tail, all rows go through its shuffle join, and the wide head values are joined only afterwards. If the
        rows will only be summed, :meth:`sums` shuffles far less data.

        If the documents were just repartitioned by the ``shuffled_by`` column, rows stay in their partition instead.
        That shuffle is read twice, and only the head misses are joined to the tail and repartitioned back.
        """
        with_head = self._with_head(terms)
        if self.tail is None:
            return with_head
        if shuffled_by is not None:
            tail_df = (
                with_head.filter(_is_head_miss())
                .select(*terms.columns)
                .join(self.tail, _keys(self.tail), "left")
            )
            return with_head.filter(~_is_head_miss()).unionByName(
                tail_df.repartition(shuffled_by)
            )
        # Head misses hash by term to match the tail. Other rows only pass through, so salt them to avoid skew.
        salt = F.when(_is_head_miss(), F.hash("term")).otherwise(F.hash(*terms.columns))
        keys = _keys(self.tail)
        value_cols = self.tail.drop(*keys).columns
        tail = self.tail.select(
            F.hash("term").alias("tail_route"),
            *keys,
            F.struct(*value_cols).alias("tail_values"),
        )
        salted = with_head.select(*terms.columns, salt.alias("tail_route"))
        with_tail = salted.join(tail, ["tail_route", *keys], "left")
        coalesced_cols = {
            name: F.coalesce(name, F.col("tail_values")[name]) for name in value_cols
        }
        return (
            self._with_head(with_tail)
            .withColumns(coalesced_cols)
            .drop("tail_route", "tail_values")
        )

    def sums(
        self,
        terms: DataFrame,
        keys: Sequence[str],
        n_classes: int,
        per_class: Mapping[str, str],
        totals: Mapping[str, Column],
        derived: Mapping[str, Column],
        settings: Column | None = None,
    ) -> DataFrame:
        """Join ``terms`` to their weights, add the ``derived`` columns and aggregate with :func:`class_sums`.

        ``settings`` is a generator column that explodes each joined row and adds grouping keys.

        With a tail, each task pre-aggregates its head matches into one row per document and counts the occurrences
        of each head miss. Both kinds of row share one shuffle. The wide partial sums then stay in their partition,
        while the misses are joined to the tail and shuffled back to them.
        """
        df = self._with_head(terms)
        features = [name for name in terms.columns if name not in keys]
        if settings is not None:
            keys, df = [*keys, *df.select(settings).columns], df.select("*", settings)
        if self.tail is None:
            return class_sums(
                df.withColumns(derived), keys, n_classes, per_class, totals
            )

        # A struct key forces a shuffle even if the input is already partitioned by the keys, and Spark can reuse it.
        groups = {
            "head_key": F.struct(*keys),
            "missed_term": F.when(_is_head_miss(), F.struct(*features)),
        }
        sum_cols = {**totals, "n_missed": _is_head_miss().cast("int")}
        summed = class_sums(
            df.withColumns({**derived, **groups}),
            list(groups),
            n_classes,
            per_class,
            sum_cols,
        )
        # Both branches read every sum and filter on one, so column pruning and pushdown leave their scans identical.
        in_head = F.col("n_missed") == 0
        head_sums = F.when(in_head, F.struct(*per_class, *totals)).alias("head_sums")
        partials = summed.select(*groups, "n_missed", head_sums)
        misses = partials.filter(~in_head).select(
            "head_key.*", "missed_term.*", "n_missed", "head_sums"
        )
        # A literal null would be constant-folded. This one keeps the union's inputs co-partitioned, avoiding a shuffle.
        key_cols = {**groups, "missed_term": F.when(in_head, F.struct(*features))}
        joined = (
            misses.join(self.tail, _keys(self.tail), "left")
            .withColumns(key_cols)
            .drop(*keys)
            .repartition(*groups)
        )
        combined = joined.unionByName(
            partials.filter(in_head), allowMissingColumns=True
        ).select("*", "head_key.*")
        sums = _add_missed_terms(
            combined.withColumns(derived), list(groups), n_classes, per_class, totals
        )
        return sums.select("head_key.*", *per_class, *totals)

    def _with_head(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.head), _keys(self.head), "left")


def _is_head_miss() -> Column:
    return F.col("weights").isNull() & F.col("term").isNotNull()


def _add_missed_terms(
    df: DataFrame,
    keys: Sequence[str],
    n_classes: int,
    per_class: Mapping[str, str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`class_sums` over partial ``head_sums`` rows and head misses, weighting misses by ``n_missed``."""
    is_miss = F.col("head_sums").isNull()
    sums = F.col("head_sums")
    if not _is_dense(df.sparkSession, n_classes):
        # Sparse aggregation only visits slots that have a weight, but the head sums span every slot.
        is_map = isinstance(df.schema["weights"].dataType, MapType)
        zeros = F.array_repeat(F.lit(0.0), n_classes)
        zero_weights = (
            F.map_from_arrays(F.sequence(F.lit(0), F.lit(n_classes - 1)), zeros)
            if is_map
            else zeros
        )
        df = df.withColumn(
            "weights", F.when(is_miss, F.col("weights")).otherwise(zero_weights)
        )
    template = "if(head_sums IS NULL, n_missed * ({sql}), head_sums.{name}[{{slot}}])"
    per_class = {
        name: template.format(sql=sql, name=name) for name, sql in per_class.items()
    }
    totals = {
        name: F.when(is_miss, F.col("n_missed") * value).otherwise(sums[name])
        for name, value in totals.items()
    }
    return class_sums(df, keys, n_classes, per_class, totals)


def _keys(df: DataFrame) -> list[str]:
    return [name for name in ("version", "term") if name in df.columns]


def class_sums(
    df: DataFrame,
    keys: Sequence[str],
    n_classes: int,
    per_class: Mapping[str, str],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group a DataFrame with a ``weights`` column by ``keys`` and compute per-class sums.

    ``per_class`` maps output names to SQL templates over one class's weight ``{w}`` and its ``{slot}``. Each must
    evaluate to 0 for a weight of 0, and produces an array with one sum per slot. ``totals`` maps output names to
    scalar columns summed in the same aggregation.
    """
    totals = totals or {}
    if not _is_dense(df.sparkSession, n_classes):
        return _sparse_class_sums(df, keys, n_classes, per_class, totals)
    arrays = []
    for name, template in per_class.items():
        sums = (
            f"coalesce(sum({template.format(w=f'weights[{slot}]', slot=slot)}), 0d)"
            for slot in range(n_classes)
        )
        arrays.append(
            F.expr(f"cast(array({', '.join(sums)}) AS array<double>) AS {name}")
        )
    return df.groupBy(*keys).agg(
        *arrays, *(F.sum(value).alias(name) for name, value in totals.items())
    )


def _sparse_class_sums(
    df: DataFrame,
    keys: Sequence[str],
    n_classes: int,
    per_class: Mapping[str, str],
    totals: Mapping[str, Column],
) -> DataFrame:
    all_slots = F.sequence(F.lit(0), F.lit(n_classes - 1))
    is_map = isinstance(df.schema["weights"].dataType, MapType)
    entries = F.col("weights") if is_map else F.map_from_arrays(all_slots, "weights")
    is_first_entry = F.coalesce("entry", F.lit(0)) == 0
    per_entry = {
        name: F.expr(sql.format(w="entry_weight", slot="entry_slot"))
        for name, sql in per_class.items()
    }
    slot_sums = (
        df.select(
            "*",
            F.posexplode_outer(entries).alias("entry", "entry_slot", "entry_weight"),
        )
        .groupBy(*keys, "entry_slot")
        .agg(
            *(F.sum(value).alias(name) for name, value in per_entry.items()),
            *(
                F.sum(F.when(is_first_entry, value)).alias(name)
                for name, value in totals.items()
            ),
        )
    )
    zeros = F.map_from_arrays(all_slots, F.array_repeat(F.lit(0.0), n_classes))

    def to_dense_array(name: str) -> Column:
        sums = F.collect_list(
            F.when(F.col("entry_slot").isNotNull(), F.struct("entry_slot", name))
        )
        return F.map_values(
            F.map_zip_with(
                zeros, F.map_from_entries(sums), lambda _, zero, x: F.coalesce(x, zero)
            )
        )

    return slot_sums.groupBy(*keys).agg(
        *(to_dense_array(name).alias(name) for name in per_class),
        *(F.sum(name).alias(name) for name in totals),
    )
