"""Model requests: fixed instructions plus a JSON payload per batch, built in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def instructions(language: str = "Indonesian", max_words: int = 5) -> str:
    """The instruction text that precedes every payload."""
    return (
        f"You label purchasing records. The payload holds raw_values; give each one labels in {language}.\n\n"
        "Labels:\n"
        f"* name the thing bought, in no more than {max_words} words, as narrowly as the text allows;\n"
        "* two spellings of one thing share a label, but two kinds of thing never do;\n"
        "* a text such as 'kertas dan tinta' buys two things and has two labels.\n\n"
        "Answer:\n"
        "* a single JSON object shaped like required_output_schema, and nothing before or after it;\n"
        "* one mapping for each of the raw_values, whose raw_value is the unchanged text;\n"
        "* column_hint, if there is one, says what the column is about.\n\n"
        "Payload:\n"
    )


def repair_note(max_words: int = 5) -> str:
    """Correction appended to the prompt when a reply had a label that was too long."""
    return (
        f"\n\nYour previous reply had a label longer than {max_words} words. "
        f"Answer again with every label at most {max_words} words long."
    )


def output_schema() -> Column:
    """The reply schema the model must follow, as a JSON-ready struct."""
    return F.struct(
        F.lit("string").alias("column_description"),
        F.array(F.struct(F.lit("string").alias("raw_value"), F.array(F.lit("string")).alias("labels"))).alias(
            "mappings"
        ),
    )


def build_requests(batches: DataFrame, language: str = "Indonesian", max_words: int = 5) -> DataFrame:
    """One request per batch: (column_name, batch_index, raw_values, payload, prompt).

    ``batches`` holds column_name, batch_index, raw_values and column_hint.
    The payload keeps a null hint as JSON null.
    """
    payload = F.to_json(
        F.struct(
            F.col("column_name"),
            F.col("column_hint"),
            F.col("raw_values"),
            output_schema().alias("required_output_schema"),
        ),
        {"ignoreNullFields": "false"},
    )
    return batches.select(
        "column_name",
        "batch_index",
        "raw_values",
        "column_hint",
        payload.alias("payload"),
    ).withColumn("prompt", F.concat(F.lit(instructions(language, max_words)), F.col("payload")))
