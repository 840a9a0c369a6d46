"""Parse block explorer API responses saved by a collector."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    inline_outer,
    lit,
    posexplode,
    to_json,
    transform,
    when,
)

from chainsift.functions.parsing import parse_amount, parse_number
from chainsift.plans.ranking import first_per_group
from chainsift.sources.schemas import (
    FIELDS,
    DEDUP_KEY_COLUMNS,
    require_columns,
    string_schema,
)

ENTRY_SCHEMA = string_schema(FIELDS)

# Read entries as strings first so that one malformed element cannot invalidate the page. The status
# is a variant to distinguish the string "1" from the number 1.
_ENVELOPE_SCHEMA = "page struct<status: variant, message: string, result: array<string>>, closed boolean"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Period:
    """A time range from 00:00 UTC on ``start`` to 00:00 UTC on ``end``, inclusive."""

    start: date
    end: date

    def holds(self, epoch_seconds: Column) -> Column:
        """Return whether a timestamp falls within the period."""
        start_dt, end_dt = (
            datetime.combine(day, time(), UTC) for day in (self.start, self.end)
        )
        return epoch_seconds.between(int(start_dt.timestamp()), int(end_dt.timestamp()))


STUDY_PERIOD = Period(date(2020, 10, 13), date(2024, 8, 7))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``body`` into ``outcome``, ``message`` and an array of ``entries``.

    The outcome is 'malformed' unless the body is a single JSON object, 'empty' for an empty result
    array, 'ok' for an array with status "1", and otherwise 'failed'. Only 'ok' pages have entries.
    """
    require_columns(pages, ["page_id", "body"], "pages")
    # Spark accepts truncated JSON and trailing text. The sentinel field after the body is only
    # parsed if the body is exactly one JSON value.
    wrapped = concat(lit('{"page":'), col("body"), lit(',"closed":true}'))
    # Use a generator so the optimizer does not re-parse the body for every referenced field.
    envelope = inline_outer(
        array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    result = col("page.result")
    outcome = (
        when(col("closed").isNull() | col("page").isNull(), "malformed")
        .when(array_size(result) == 0, "empty")
        .when(result.isNotNull() & (to_json("page.status") == '"1"'), "ok")
        .otherwise("failed")
    )
    raw_entries = when(outcome == "ok", result).otherwise(array())
    return pages.select("*", envelope).select(
        *[name for name in pages.columns if name != "body"],
        outcome.alias("outcome"),
        col("page.message").alias("message"),
        transform(raw_entries, lambda text: from_json(text, ENTRY_SCHEMA)).alias(
            "entries"
        ),
    )


def parse_entry_time(entry: Column) -> Column:
    """Return an entry's timestamp in epoch seconds, or null if it cannot be parsed."""
    return parse_number(entry["timeStamp"])


def needs_refetch() -> Column:
    """Return whether a parsed page should be fetched again."""
    return col("outcome").isin("failed", "malformed")


def extract_unique_entries(parsed_pages: DataFrame, period: Period) -> DataFrame:
    """Return deduplicated transfers in the period, with raw columns, ``ts`` and ``amount``.

    The first occurrence is kept; ``page_id`` and ``position`` identify its source.
    """
    entry = col("entry")
    entries = parsed_pages.select(
        "page_id", posexplode("entries").alias("position", "entry")
    ).select(
        "page_id",
        "position",
        parse_entry_time(entry).alias("ts"),
        *[entry[field].alias(column) for field, column in FIELDS.items()],
    )
    in_period = entries.filter(period.holds(col("ts")))
    return first_per_group(
        in_period, ["page_id", "position"], DEDUP_KEY_COLUMNS
    ).withColumn("amount", parse_amount(col("raw_value"), col("token_decimal")))
