"""Query a warehouse with predefined named queries or ad hoc Spark SQL."""

import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators import competitions, leaderboards, matches
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import (
    EVENTS,
    MATCH_TABLES,
    MATCHES,
    METRIC_TABLES,
    PLAYER_MATCH_STATS,
    Warehouse,
)

# Leaderboards are ranked in a single task. Use SQL for larger results.
MAX_LIMIT = 100_000

# Logical plan nodes that write data, modify the session or launch a process, even if the statement starts as a query.
_COMMAND_PLAN_CLASSES = [
    f"org.apache.spark.sql.catalyst.plans.logical.{name}"
    for name in ("Command", "ParsedStatement", "InsertIntoDir", "ScriptTransformation")
]


class BadRequestError(ValueError):
    """Raised when a query request is invalid or cannot be served."""


@dataclass(frozen=True)
class Question:
    """A predefined query: an operator and the tables passed as its leading arguments. The rest are query parameters."""

    operator: Callable[..., DataFrame]
    tables: tuple[TableSpec, ...]

    @property
    def parameters(self) -> list[inspect.Parameter]:
        return list(inspect.signature(self.operator).parameters.values())[
            len(self.tables) :
        ]

    @property
    def description(self) -> str:
        return inspect.getdoc(self.operator).splitlines()[0].replace("``", "")


QUESTIONS = {
    "matches_per_competition": Question(
        competitions.matches_per_competition, (MATCHES,)
    ),
    "goals_per_competition": Question(
        competitions.goals_per_competition, (MATCHES, EVENTS)
    ),
    "top_scorers": Question(leaderboards.top_scorers, (PLAYER_MATCH_STATS,)),
    "top_xg": Question(leaderboards.top_xg, (PLAYER_MATCH_STATS,)),
    "best_pass_completion": Question(
        leaderboards.best_pass_completion, (PLAYER_MATCH_STATS,)
    ),
    "top_tacklers": Question(leaderboards.top_tacklers, (PLAYER_MATCH_STATS,)),
    "match_summary": Question(matches.match_summary, (MATCHES, EVENTS)),
    "data_quality_goals_vs_score": Question(
        matches.reconciliation_report, (MATCHES, EVENTS)
    ),
}
PARAMETERS = sorted(
    {
        parameter.name
        for question in QUESTIONS.values()
        for parameter in question.parameters
    }
)


def answer_question(
    warehouse: Warehouse, name: str, **parameters: int | None
) -> DataFrame:
    """Run a predefined query by name.

    Parameters must be integers and are added to the plan as literals. None selects the default. Parameters used
    only by other queries are ignored, so one parameter set can be shared across requests.
    """
    if name not in QUESTIONS:
        raise BadRequestError(
            f"there is no question named {name!r}; choose from {', '.join(sorted(QUESTIONS))}"
        )
    question = QUESTIONS[name]
    arguments = _resolve_arguments(
        name, {key: value for key, value in parameters.items() if value is not None}
    )
    warehouse.require_matches()
    if PLAYER_MATCH_STATS in question.tables and not warehouse.has(PLAYER_MATCH_STATS):
        raise BadRequestError(
            f"{name} needs the player metrics, which have not been built"
        )
    tables = (
        warehouse.read(table).selectExpr(*table.schema.names)
        for table in question.tables
    )
    return question.operator(*tables, **arguments)


def run_sql(warehouse: Warehouse, statement: str, **parameters: Any) -> DataFrame:
    """Run a Spark SQL query against the warehouse views, binding ``parameters`` to its ``:name`` markers."""
    require_read_only_query(warehouse.spark, statement)
    warehouse.require_matches()
    register_views(warehouse)
    return warehouse.spark.sql(statement, args=parameters or None)


def require_read_only_query(spark: SparkSession, statement: str) -> None:
    """Reject any statement that is not a query, based on its parsed logical plan. Nothing is executed or resolved.

    This prevents requests from modifying data or the session. It is not a sandbox: a query can still read other files
    and call any function registered in the session.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(statement)
    try:
        parser.parseQuery(statement)
    except ParseException as error:
        # Trailing semicolons are valid in a statement, but the query grammar does not accept them.
        if error.getMessageParameters().get("error") != "';'":
            raise BadRequestError(
                f"only queries are answered, not {plan.nodeName()}"
            ) from None
    for node in _iter_plan_nodes(plan):
        if any(
            is_instance_of(spark.sparkContext._gateway, node, class_name)
            for class_name in _COMMAND_PLAN_CLASSES
        ):
            raise BadRequestError(f"only queries are answered, not {node.nodeName()}")


def register_views(warehouse: Warehouse) -> list[str]:
    """Register existing match and metric tables as temp views and return their names. Raise if a table is corrupted."""
    view_names = []
    for table in (*MATCH_TABLES, *METRIC_TABLES):
        if warehouse.has(table):
            warehouse.read(table).createOrReplaceTempView(table.name)
            view_names.append(table.name)
        else:
            warehouse.spark.catalog.dropTempView(table.name)
    return view_names


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every node of a logical plan, including those in subqueries and CTEs."""
    stack = [plan]
    while stack:
        yield (node := stack.pop())
        for children in (node.children(), node.innerChildren()):
            stack.extend(map(children.apply, range(children.size())))


def _resolve_arguments(name: str, provided_args: dict[str, Any]) -> dict[str, int]:
    for key, value in provided_args.items():
        if key not in PARAMETERS:
            raise BadRequestError(
                f"there is no parameter named {key!r}; choose from {', '.join(PARAMETERS)}"
            )
        if type(value) is not int or (key == "limit" and not 0 <= value <= MAX_LIMIT):
            raise BadRequestError(f"{value!r} is not a valid {key}")
    query_parameters = QUESTIONS[name].parameters
    for parameter in query_parameters:
        if parameter.default is parameter.empty and parameter.name not in provided_args:
            raise BadRequestError(f"{name} needs a {parameter.name}")
    return {
        parameter.name: provided_args[parameter.name]
        for parameter in query_parameters
        if parameter.name in provided_args
    }
