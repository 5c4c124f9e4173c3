"""Validation and de-duplication of the card edit log.

Rows sharing a ``seq`` are the same edit delivered again. Each edit is judged
once against the catalogue's NOT NULL, length and range rules; failing edits go
to quarantine with the first rule they break, the rest are the valid edits every
load uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import card_key, set_code, split_tokens

RULES = ["null_required", "set_code_length", "text_length", "stat_range"]
STATS = ["energy", "power", "might", "cost"]


def _longer(col: str, n: int) -> Column:
    return F.coalesce(F.length(col) > n, F.lit(False))


def _any_longer(arr: Column, n: int) -> Column:
    return F.coalesce(F.exists(arr, lambda t: F.length(t) > n), F.lit(False))


def _any_part_longer(text: Column, delimiter: str, n: int) -> Column:
    """Only a text that is itself too long can have such a part, so few texts are split."""
    return F.coalesce(F.length(text) > n, F.lit(False)) & _any_longer(split_tokens(text, delimiter), n)


def rejection_rule(prefix: str = "") -> Column:
    """The first rule an edit breaks, or NULL for a valid edit."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    null_required = (
        c("riot_id").isNull() | c("name").isNull() | c("set_name").isNull()
        | c("rarity").isNull() | c("collector_number").isNull()
    )
    code_too_long = F.coalesce(F.length(set_code(c("riot_id"))) > 8, F.lit(False))
    text_too_long = (
        _longer(prefix + "riot_id", 255) | _longer(prefix + "name", 255)
        | _longer(prefix + "set_name", 255) | _longer(prefix + "img", 255)
        | _longer(prefix + "thumbnail", 255) | _longer(prefix + "rarity", 32)
        | _longer(prefix + "description", 1000) | _longer(prefix + "flavor_text", 1000)
        | _any_part_longer(c("type_text"), ",", 32)
        | _any_part_longer(c("domain_text"), ",", 32)
        | _any_longer(c("tags"), 32) | _any_longer(c("keywords"), 32)
        | _any_part_longer(c("artist_text"), " & ", 255)
    )
    out_of_range = F.lit(False)
    for s in STATS:
        out_of_range = out_of_range | F.coalesce(~c(s).between(-128, 127), F.lit(False))
    return (
        F.when(null_required, "null_required")
        .when(code_too_long, "set_code_length")
        .when(text_too_long, "text_length")
        .when(out_of_range, "stat_range")
    )


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per seq (copies are identical, so any copy will do)."""
    return edits.dropDuplicates(["seq"])


def dedupe_card_edits(edits: DataFrame) -> DataFrame:
    """seq values delivered more than once, with their number of copies."""
    return (
        edits.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )


def validate_card_edits(edits: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every edit with a ``rule`` column: the first failing rule, NULL when valid.

    Copies are identical, so each row is judged before copies are dropped: the
    shuffle on ``seq`` then carries only the columns that the caller reads.
    """
    judged = edits.withColumn("rule", rejection_rule())
    return distinct_edits(judged) if dedupe else judged


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Quarantine: the rejected edits, unchanged, with their rule."""
    return distinct_edits(validate_card_edits(edits, dedupe=False).where(F.col("rule").isNotNull()))


def valid_edits(edits: DataFrame, dedupe: bool = True) -> DataFrame:
    """The edits every load applies, with ``card_key`` added.

    The merges downstream are idempotent (max/min over ``seq``), so a caller that
    only folds may pass ``dedupe=False`` and skip the shuffle on ``seq``.
    """
    valid = edits.where(rejection_rule().isNull()).withColumn("card_key", card_key("riot_id"))
    return distinct_edits(valid) if dedupe else valid


def list_tokens(edits: DataFrame, text_col: str, delimiter: str, lower: bool) -> DataFrame:
    """(seq, card_key, pos, token) for each non-blank token of a delimited list.

    Tokens are trimmed of spaces only (tabs stay); NULL or empty text adds nothing.
    """
    exploded = edits.select(
        "seq", "card_key", F.posexplode(split_tokens(text_col, delimiter)).alias("pos", "token")
    ).where(F.col("token") != "")
    if lower:
        exploded = exploded.withColumn("token", F.lower("token"))
    return exploded


def array_elements(edits: DataFrame, array_col: str) -> DataFrame:
    """(seq, card_key, pos, element) for each non-NULL element; pos is 1-based."""
    return edits.select(
        "seq", "card_key", F.posexplode(array_col).alias("pos", "element")
    ).where(F.col("element").isNotNull()).withColumn("pos", (F.col("pos") + 1).cast("int"))
