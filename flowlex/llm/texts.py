"""Column functions that run one Python function over every text of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string


def per_value(make: Callable[[], Callable], returns: str | DataType):
    """A column function that applies ``make()``'s result to each value, nulls included.

    ``make`` runs once per task, so what it builds (a trie, an automaton, a cache)
    is shared by all rows of the task. Values arrive as Python objects of the
    column's type; a struct is returned as a tuple in field order. The function is
    marked non-deterministic only so that Spark never evaluates it twice per row.
    """
    arrow_type = to_arrow_type(_parse_datatype_string(returns) if isinstance(returns, str) else returns)

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for batch in batches:
            yield pa.array([each(value.as_py()) for value in batch], type=arrow_type)

    return apply.asNondeterministic()
