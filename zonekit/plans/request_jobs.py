"""Request jobs over ``raw_requests``, ``request_log`` and the buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators import answering as ans
from zonekit.operators import requests as rq
from zonekit.operators.cell_demand import cell_demand
from zonekit.operators.zone_stats import building_grid_density
from zonekit.plans import inputs
from zonekit.plans.inputs import WORKLOAD_BINS, WORKLOAD_CONFIDENCE
from zonekit.session import new_output_dir, shared_dir


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.parse_requests(inputs.raw_requests(spark, data_dir))


def parsed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests written once to the shared checkpoint folder.

    Answering reads the typed requests several times (questions, the join
    back, size checks); a reliable checkpoint parses and deduplicates the raw
    table once and cuts the lineage, so a lost executor re-reads files
    instead of re-parsing.
    """
    shared_dir(spark)
    return parse_requests(spark, data_dir).checkpoint(eager=True)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.distinct_requests(parsed_snapshot(spark, data_dir))


def request_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.request_validation_summary(parsed_snapshot(spark, data_dir))


def top_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.top_questions(parsed_snapshot(spark, data_dir))


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.approx_distinct_questions(parsed_snapshot(spark, data_dir))


def resolve_log_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rq.resolve_log_zones(inputs.request_log(spark, data_dir), inputs.zones(spark, data_dir))
    return r.select("request_id", "run_id", "query_type", "box_a", "box_b", "error")


def answer_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and answer every raw request; responses are written as JSON lines."""
    answers = ans.answer_requests(inputs.clean(spark, data_dir), parsed_snapshot(spark, data_dir))
    out = new_output_dir(spark, "answer_request_batch")
    answers.write.mode("errorifexists").json(out, ignoreNullFields=False)
    return spark.read.schema("request_id bigint, consulta string, response string, error string").json(out)


def answer_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer each logged request should have received, zones resolved to boxes."""
    resolved = rq.resolve_log_zones(inputs.request_log(spark, data_dir), inputs.zones(spark, data_dir))
    shared_dir(spark)
    questions = ans.logged_questions(resolved, WORKLOAD_BINS).checkpoint(eager=True)
    answers = ans.answer_requests(inputs.clean(spark, data_dir), questions).drop("run_id")
    runs = questions.select("request_id", "run_id")
    return runs.join(answers, "request_id", "inner").select("request_id", "run_id", "consulta", "response", "error")


def zone_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1-Q3 and Q5 responses of every named zone, written as JSON lines."""
    responses = ans.zone_responses(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE, WORKLOAD_BINS)
    out = new_output_dir(spark, "zone_responses_json")
    responses.write.mode("errorifexists").json(out)
    return spark.read.schema("zone_id string, consulta string, response string").json(out)


def grid_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests about each grid cell that holds buildings of sufficient confidence."""
    cells = building_grid_density(inputs.clean(spark, data_dir), WORKLOAD_CONFIDENCE)
    return cell_demand(cells, parse_requests(spark, data_dir))
