"""Helpers to write Spark SQL expression text safely."""

from __future__ import annotations


def lit(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def upper_sql(expr: str) -> str:
    """SQL: ``upper(expr)``, with ASCII text mapped by ``translate``.

    Spark's ``upper`` maps case through ICU, which is slow per row; for ASCII
    text the plain letter mapping gives the same result.
    """
    return (f"CASE WHEN {expr} RLIKE '^[\\x00-\\x7F]*$' THEN translate({expr}, '{_LOWER}', '{_UPPER}') "
            f"ELSE upper({expr}) END")


def ascii_lower_sql(expr: str) -> str:
    """SQL: ``expr`` with ASCII capitals in lower case (other characters kept).

    Enough to compare against lower-case ASCII words or to read the exponent
    marker of a number."""
    return f"translate({expr}, '{_UPPER}', '{_LOWER}')"


def in_list(values) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def named_struct(fields: dict[str, str]) -> str:
    """SQL: a struct of the given expressions by field name."""
    return "named_struct(" + ", ".join(f"{lit(name)}, {expr}" for name, expr in fields.items()) + ")"


ROW = "_row"  # how expressions of ``RareSteps`` call the results of the step before


class RareSteps:
    """Dependent computations that only few rows need, as one SQL expression.

    Columns of a projection are computed for every row.  Here the steps are nested
    ``transform`` calls over an array of structs with the given field names, which is
    null for rows that don't need them, so those pass all steps at once.
    """

    def __init__(self, sql: str, names: list[str]):
        self.sql = sql
        self.names = names

    def step(self, fields: dict[str, str], drop: tuple[str, ...] = ()) -> "RareSteps":
        """Compute ``fields`` from the step before and keep its fields, except those in ``drop``."""
        kept = {name: f"{ROW}.{name}" for name in self.names if name not in drop}
        self.sql = f"transform({self.sql}, {ROW} -> {named_struct({**kept, **fields})})"
        self.names = [*kept, *fields]
        return self


FENCE_PARTITIONS = 1 << 24


class SqlChain:
    """A chain of projections over one input, written as nested SQL and
    analysed once by a single ``spark.sql`` call.

    Building dozens of dependent projections one DataFrame call at a time
    costs an analysis pass per call; one query keeps plan construction to a
    fraction of a second however many columns the contract checks need.
    """

    def __init__(self, df):
        self.df = df
        self.columns = list(df.columns)
        self.sql = "SELECT * FROM __SOURCE__"
        self.depth = 0

    def select(self, exprs: list[tuple[str, str]] | list[str], keep: list[str] | None = None,
               drop: tuple[str, ...] = ()) -> "SqlChain":
        """Project ``keep`` (default: all current columns minus ``drop``) plus
        ``exprs``: ``(name, sql)`` pairs, or raw select items (generators)."""
        kept = [c for c in (self.columns if keep is None else keep) if c not in drop]
        items = [ident(c) for c in kept]
        names = list(kept)
        for e in exprs:
            if isinstance(e, tuple):
                items.append(f"{e[1]} AS {ident(e[0])}")
                names.append(e[0])
            else:
                items.append(e[0] if isinstance(e, list) else e)
        self.depth += 1
        self.sql = f"SELECT {', '.join(items)} FROM ({self.sql}) AS _s{self.depth}"
        self.columns = names
        return self

    def generate(self, item: str, outputs: list[str], keep: list[str] | None = None) -> "SqlChain":
        """Project a generator (``explode``/``inline``) with the given output names."""
        kept = self.columns if keep is None else keep
        self.depth += 1
        self.sql = f"SELECT {', '.join([ident(c) for c in kept] + [item])} FROM ({self.sql}) AS _s{self.depth}"
        self.columns = list(kept) + outputs
        return self

    def fence(self) -> "SqlChain":
        """End the fused (whole-stage generated) code here.

        A ``COALESCE`` hint with more partitions than any input has keeps every
        partition as it is (no shuffle, no merge) but is executed outside fused
        code, so the projections on either side compile into separate
        functions.  Long chains of checks need this to stay within the JVM's
        64 KB method limit; beyond it Spark silently drops code generation.
        """
        self.depth += 1
        self.sql = f"SELECT /*+ COALESCE({FENCE_PARTITIONS}) */ * FROM ({self.sql}) AS _s{self.depth}"
        return self

    def drop(self, *names: str) -> "SqlChain":
        return self.select([], drop=names)

    def build(self):
        text = self.sql.replace("{", "{{").replace("}", "}}").replace("__SOURCE__", "{source}")
        return self.df.sparkSession.sql(text, source=self.df)
