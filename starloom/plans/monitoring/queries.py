"""Replay the saved feed through each monitor in three chunks, restarting from the checkpoint for each chunk."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.model import MESSAGE_ID_COLUMNS, USER
from starloom.runtime import run_actions_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.folders import new_work_dir
from starloom.sources.replay import replay_in_chunks
from starloom.streaming.deliveries import read_deliveries, start_delivery_matching
from starloom.streaming.reject_rate import reject_rate_table, start_reject_rate
from starloom.streaming.sessions import read_sessions, start_activity_sessions
from starloom.streaming.signups import signup_table, start_signup_windows


def _result_and_progress_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = new_work_dir(spark)
    return f"{work_dir}/result", f"{work_dir}/progress"


def stream_signup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, user count and mean age per hour and nationality."""
    replay = Dataset(spark, data_dir).message_replay()
    output_path, checkpoint_path = _result_and_progress_paths(spark)
    replay_in_chunks(
        lambda: start_signup_windows(replay.stream(), output_path, checkpoint_path),
        replay,
    )
    return signup_table(spark, output_path).read().drop("ages", "age_sum")


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's reject rate over sliding ten-minute windows, with alerts when data quality degrades."""
    replay = Dataset(spark, data_dir).response_replay()
    output_path, checkpoint_path = _result_and_progress_paths(spark)
    replay_in_chunks(
        lambda: start_reject_rate(replay.stream(), output_path, checkpoint_path), replay
    )
    return reject_rate_table(spark, output_path).read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition's messages, starting a new session after a gap of more than five minutes."""
    replay = Dataset(spark, data_dir).message_replay()
    output_path, checkpoint_path = _result_and_progress_paths(spark)
    replay_in_chunks(
        lambda: start_activity_sessions(replay.stream(), output_path, checkpoint_path),
        replay,
    )
    return read_sessions(spark, output_path)


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid response to its user's first message within ten minutes, keeping unmatched responses."""
    dataset = Dataset(spark, data_dir)
    responses, messages = run_actions_concurrently(
        spark, dataset.response_replay, dataset.message_replay
    )
    output_path, checkpoint_path = _result_and_progress_paths(spark)
    replay_in_chunks(
        lambda: start_delivery_matching(
            responses.stream(), messages.stream(), output_path, checkpoint_path
        ),
        responses,
        messages,
    )
    return read_deliveries(spark, output_path)
