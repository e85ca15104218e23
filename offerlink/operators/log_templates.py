"""Group the runner's free-text log lines into recurring message templates.

Tokens that look like variable values are masked by regex first. Variables that look like ordinary
words, such as names, are then inferred from the data: they are the rare words at positions with
high cardinality across similar lines. Low-cardinality alternatives, such as the reasons for a
warning, remain separate templates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from offerlink.functions.text import trim_space
from offerlink.operators.hot_keys import look_up
from offerlink.sources.folders import materialize

PLACEHOLDER = "<*>"
MAX_ALTERNATIVES = 12

_LOG_LEVEL_PATTERN = r"(?i)\A(?:<\*> )?\W*(DEBUG|INFO|WARN|ERROR|FATAL)(?:ING)?\b"
# Matches a variable token: one that contains a digit or is an address, a path or an assignment.
_VALUE_PATTERN = r"(?=[^ ]*?[\p{Nd}@/=])[^ ]++"


def mask_values(line: Column) -> Column:
    """Normalize whitespace and replace each sequence of variable tokens with `<*>`."""
    normalized = regexp_replace(trim_space(line), r"(?U)\s++", " ")
    return regexp_replace(
        normalized, f"(?<![^ ]){_VALUE_PATTERN}(?: {_VALUE_PATTERN})*+", PLACEHOLDER
    )


def extract_log_level(template: Column) -> Column:
    """Extract the log level from the start of a message, defaulting to INFO."""
    level = upper(regexp_extract(template, _LOG_LEVEL_PATTERN, 1))
    return when(level == "", "INFO").otherwise(level)


def extract_message_templates(
    log_lines: DataFrame, attempts: DataFrame, max_alternatives: int = MAX_ALTERNATIVES
) -> DataFrame:
    """Return each campaign's message templates with their line and attempt counts.

    `level_share` is a template's fraction of the campaign's lines at the same log level, which
    highlights the most common warnings and errors. Lines from removals and unknown attempts are
    grouped under a null campaign, and blank lines under an empty template, so `lines` sums to the
    total number of distinct lines.
    """
    line_text = coalesce("line_text", lit("")).alias("line_text")
    masked = (
        log_lines.select("attempt_id", "line_no", line_text)
        .distinct()
        .groupBy("attempt_id", mask_values(col("line_text")).alias("masked"))
        .agg(count("*").alias("lines"), F.min("line_text").alias("example"))
    )
    masked = materialize(masked, "masked")
    templates = _mask_rare_words(masked, max_alternatives)
    attempt_campaigns = attempts.select("attempt_id", "campaign_id").distinct()
    template_counts = (
        look_up(masked, templates, ["masked"], "left")
        .join(attempt_campaigns, "attempt_id", "left")
        .groupBy("campaign_id", coalesce("template", "masked").alias("template"))
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("attempt_id").alias("attempts"),
            F.min("example").alias("example"),
        )
        .withColumn("level", extract_log_level(col("template")))
    )
    template_counts = materialize(template_counts, "patterns")
    level_key = ["campaign_id", "level"]
    level_totals = template_counts.groupBy(level_key).agg(
        F.sum("lines").alias("level_lines")
    )
    level_share = (col("lines") / col("level_lines")).alias("level_share")
    return look_up(template_counts, level_totals, level_key).select(
        *level_key, "template", "lines", "attempts", level_share, "example"
    )


def _mask_rare_words(masked: DataFrame, max_alternatives: int) -> DataFrame:
    """Return a `template` for each `masked` line that has rare words at high-cardinality positions.

    Lines are compared if they have the same log level, first word and word count. A word is rare
    if its relative frequency at its position is below `1 / max_alternatives`.
    """
    words = split("masked", " ")
    signature = xxhash64(
        extract_log_level(col("masked")), get(words, 0), size(words)
    ).alias("shape")
    position_key = ["shape", "position"]
    line_counts = (
        masked.groupBy("masked")
        .agg(F.sum("lines").alias("lines"))
        .select("masked", "lines", signature)
    )
    line_counts = materialize(
        line_counts.withColumn("digest", sha2("masked", 256)), "uses"
    )
    tokens = line_counts.select(
        "digest", "lines", "shape", posexplode(words).alias("position", "word")
    )
    word_counts = tokens.groupBy(*position_key, "word").agg(
        F.sum("lines").alias("lines")
    )
    high_cardinality = (
        word_counts.groupBy(position_key)
        .agg(count("*").alias("alternatives"), F.sum("lines").alias("all_lines"))
        .filter(col("alternatives") > max_alternatives)
    )
    is_rare = col("lines") * max_alternatives < col("all_lines")
    rare_words = look_up(word_counts, high_cardinality, position_key).filter(is_rare)
    variable_positions = (
        look_up(tokens, rare_words, [*position_key, "word"], "left_semi")
        .groupBy("digest")
        .agg(collect_list("position").alias("positions"))
    )

    def mask_word(word: Column, position: Column) -> Column:
        return when(array_contains("positions", position), PLACEHOLDER).otherwise(word)

    template = array_join(transform(words, mask_word), " ")
    return line_counts.join(variable_positions, "digest").select(
        "masked", template.alias("template")
    )
