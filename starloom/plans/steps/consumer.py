"""Individual consumer steps, each run over all messages delivered from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import consumer_instant
from starloom.functions.text import any_null, null_column_names
from starloom.model import (
    ARRIVAL_COLUMNS,
    CONTACT,
    DATE_FIELDS,
    DATE_OF_BIRTH,
    LOCATION,
    LOGIN,
    MESSAGE_ID_COLUMNS,
    REGISTER,
    TABLES,
    TOPIC_SCHEMA,
    USER,
    Table,
)
from starloom.operators.keyed import first_per_key
from starloom.operators.messages import decode_messages
from starloom.operators.star import (
    ROW_ID_KEY_FIRST,
    ROW_ID,
    STORABLE,
    split_records_as_json,
    stack_keys,
    decode_star_records,
    find_constraint_violations,
    with_stored_dates,
)
from starloom.sources.dataset import Dataset
from starloom.sources.folders import new_work_dir
from starloom.sources.replay import replay_in_chunks
from starloom.sources.tables import BatchLog
from starloom.sources.warehouse import ParquetWarehouse
from starloom.streaming.batches import start_batches
from starloom.streaming.consumer import start_consumer


def subscribe_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw messages delivered to a subscriber. Lost offsets are skipped."""
    work_dir = new_work_dir(spark)
    delivery_log = BatchLog(spark, f"{work_dir}/delivered", TOPIC_SCHEMA)
    stream_df = Dataset(spark, data_dir).topic().stream()
    checkpoint_dir = f"{work_dir}/progress"
    start_batches(
        stream_df,
        lambda batch: delivery_log.append(batch.rows, batch.name),
        checkpoint_dir,
    ).awaitTermination()
    return delivery_log.read()


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date fields of each delivery as timestamps; values the consumer cannot parse become null."""
    dates_df = decode_messages(Dataset(spark, data_dir).messages(), DATE_FIELDS)
    return dates_df.select(
        *MESSAGE_ID_COLUMNS,
        *(consumer_instant(col(name)).alias(name) for name in DATE_FIELDS),
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both date fields of each delivery to the dates stored in the warehouse."""
    dates_df = decode_messages(Dataset(spark, data_dir).messages(), DATE_FIELDS)
    return with_stored_dates(dates_df).select(*MESSAGE_ID_COLUMNS, *DATE_FIELDS)


def _candidate_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return decode_star_records(Dataset(spark, data_dir).messages(), [table]).select(
        *MESSAGE_ID_COLUMNS, *table.columns
    )


def table_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the user table."""
    return _candidate_rows(spark, data_dir, USER)


def table_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the location table."""
    return _candidate_rows(spark, data_dir, LOCATION)


def table_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the contact table."""
    return _candidate_rows(spark, data_dir, CONTACT)


def table_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the login table."""
    return _candidate_rows(spark, data_dir, LOGIN)


def table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the register table."""
    return _candidate_rows(spark, data_dir, REGISTER)


def table_date_of_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's candidate row for the date_of_birth table."""
    return _candidate_rows(spark, data_dir, DATE_OF_BIRTH)


def key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that any table rejects for a null key, with the names of the null key columns."""
    key_columns = [table.key for table in TABLES]
    null_keys_df = decode_messages(
        Dataset(spark, data_dir).messages(), key_columns
    ).filter(any_null(key_columns))
    return null_keys_df.select(
        *MESSAGE_ID_COLUMNS, null_column_names(key_columns).alias("null_keys")
    ).distinct()


def width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column whose length limit is exceeded, return the violating message count and the longest length."""
    records_df = decode_star_records(Dataset(spark, data_dir).messages())
    violations_df = (
        find_constraint_violations(records_df)
        .filter("violation = 'value_too_long'")
        .distinct()
    )
    by_column = violations_df.groupBy("table_name", "column_name", "max_length")
    return by_column.agg(
        count("*").alias("messages"), F.max("actual_length").alias("longest_text")
    )


def key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load: return each key not yet stored, with the message that would supply its row."""
    dataset = Dataset(spark, data_dir)
    candidates_df = split_records_as_json(
        decode_star_records(dataset.messages())
    ).filter(f"verdict = '{STORABLE}'")
    deduplicated_df = first_per_key(
        candidates_df.select(*ROW_ID_KEY_FIRST, *ARRIVAL_COLUMNS),
        ROW_ID_KEY_FIRST,
        ARRIVAL_COLUMNS,
    )
    return deduplicated_df.join(
        stack_keys(dataset), ROW_ID_KEY_FIRST, "left_anti"
    ).select(*ROW_ID, *MESSAGE_ID_COLUMNS)


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty user table, restarting the consumer before each batch, and return the table."""
    replay = Dataset(spark, data_dir).message_replay()
    work_dir = new_work_dir(spark)
    warehouse = ParquetWarehouse(spark, f"{work_dir}/warehouse")

    def start_query() -> StreamingQuery:
        return start_consumer(
            replay.stream(),
            warehouse,
            f"{work_dir}/refusals",
            f"{work_dir}/progress",
            [USER],
        )

    replay_in_chunks(start_query, replay)
    return warehouse.read(USER)
