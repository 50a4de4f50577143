"""Track the latest facts for each document in Spark's state store and emit a changelog with retractions.

A streaming aggregation emits only a key's new value. Sums across keys also need the previous value, to retract it.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

FACT_FIELDS = "doc_id bigint, kind string, time bigint, serial bigint"

# Up to 64 consecutive ids share one state entry, and therefore one Python call.
_ID_BITS_PER_ENTRY = 6

# Sentinels replace nulls in the state, because pandas loses precision on integer columns that contain nulls.
_NULL_SENTINELS = dict.fromkeys(("doc_id", "time", "serial"), -(1 << 63))


def compute_revisions(facts: DataFrame) -> DataFrame:
    """Emit the previous facts (``sign`` -1) and current facts (``sign`` 1) of each document changed by a batch.

    ``facts`` is a stream whose leading columns are :data:`FACT_FIELDS`. Any other columns must be string, binary or
    boolean. Only the latest fact per document and ``kind`` is kept, ordered by ``time``, then ``serial``, with nulls
    lowest. Stale and duplicate facts produce no output, regardless of when they arrive.
    """
    columns = facts.columns

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {
            tuple(fact[:2]): tuple(fact)
            for fact in (state.get[0] if state.exists else ())
        }
        current, changed_ids = dict(previous), set()
        for fact in (
            fact
            for pdf in pdfs
            for fact in zip(*(pdf[name].tolist() for name in columns))
        ):
            if fact[:2] not in current or fact[2:4] > current[fact[:2]][2:4]:
                current[fact[:2]] = fact
                changed_ids.add(fact[0])
        if changed_ids:
            state.update((list(current.values()),))
            signed = [
                (*fact, sign)
                for sign, snapshot in ((-1, previous), (1, current))
                for fact in snapshot.values()
            ]
            yield pd.DataFrame(
                [fact for fact in signed if fact[0] in changed_ids],
                columns=[*columns, "sign"],
            )

    filled = facts.withColumns(
        {
            name: F.coalesce(name, F.lit(sentinel))
            for name, sentinel in _NULL_SENTINELS.items()
        }
    )
    grouped = filled.withColumn(
        "entry", F.shiftright("doc_id", _ID_BITS_PER_ENTRY)
    ).groupBy("entry")
    revisions = grouped.applyInPandasWithState(
        update_state,
        outputStructType=StructType(list(facts.schema)).add("sign", "integer"),
        stateStructType=StructType().add("facts", ArrayType(facts.schema)),
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return revisions.withColumns(
        {
            name: F.nullif(name, F.lit(sentinel))
            for name, sentinel in _NULL_SENTINELS.items()
        }
    )
