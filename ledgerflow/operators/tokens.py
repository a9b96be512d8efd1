"""Token rows and token counts over lines of text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import dot_split, tokens


def token_rows(lines: DataFrame, id_col: str, text_col: str, split_dots: bool = False) -> DataFrame:
    """One row per token occurrence: the line id, 1-based ``pos`` and ``token``.

    Whole lines are tokenized, however long; blank and NULL lines give none.
    """
    text = dot_split(text_col) if split_dots else F.col(text_col)
    return (lines.select(id_col, F.posexplode(tokens(text)).alias("_i", "token"))
            .select(id_col, (F.col("_i") + 1).cast("int").alias("pos"), "token"))


def token_counts(lines: DataFrame, text_col: str,
                 counters: dict[str, tuple[bool, Callable[[Column], Column] | None]]) -> DataFrame:
    """One row per counter: how many tokens of all lines it keeps.

    Each counter names whether tokens are dot-split and a predicate on a
    token (``None`` keeps all).  Each tokenizer runs once per line; its
    tokens stream through one generated-code aggregate that evaluates every
    counter's predicate (partial counts per task, then one small merge).
    """
    out = None
    for split_dots in (False, True):
        mine = {name: keep for name, (dots, keep) in counters.items() if dots == split_dots}
        if not mine:
            continue
        text = dot_split(text_col) if split_dots else F.col(text_col)
        toks = lines.select(F.explode(tokens(text)).alias("_t"))
        t = F.col("_t")
        sums = toks.agg(*[(F.count(F.lit(1)) if keep is None else F.count_if(keep(t))).alias(name)
                          for name, keep in mine.items()])
        part = sums.unpivot([], list(mine), "query", "tokens")
        out = part if out is None else out.unionByName(part)
    return out
