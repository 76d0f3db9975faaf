"""Run caller-supplied SQL against named DataFrames."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Match a trailing semicolon. Strings, quoted identifiers and comments are captured to preserve their semicolons.
_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED = (
    r"""\b[rR]'[^']*+'|\b[rR]"[^"]*+"|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
)
_TRAILING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?:[\s;]|{_COMMENT})*+\Z", re.DOTALL
)

# Match a view, catalog table or file relation in an analysed plan.
_STORED_RELATION = re.compile(
    r"^[ :|+-]*(?:View|Relation|RelationV2|HiveTableRelation)\b(.*)", re.MULTILINE
)


class UnknownTableError(ValueError):
    """Raised when a statement references a table that the caller didn't supply."""


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single Spark SQL query that can reference only the tables named in `tables`.

    The names are scoped to this statement. Views, catalog tables and files can't be read or modified, and
    commands such as DROP or INSERT fail to parse.
    """
    query = (
        "(\n" + _TRAILING_SEMICOLON.sub(lambda match: match[1] or "", statement) + "\n)"
    )
    _validate_table_references(spark, query, tables)
    bindings = {f"table{index}": df for index, df in enumerate(tables.values())}
    if not bindings:
        return spark.sql(query)

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    ctes = {
        escape_braces(name): f"SELECT * FROM {{{placeholder}}}"
        for name, placeholder in zip(tables, bindings)
    }
    return spark.sql(_prepend_ctes(escape_braces(query), ctes), **bindings)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _prepend_ctes(query: str, ctes: Mapping[str, str]) -> str:
    definitions = ", ".join(
        f"{_quote_identifier(name)} AS ({subquery})" for name, subquery in ctes.items()
    )
    return f"WITH {definitions} {query}" if definitions else query


def _validate_table_references(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> None:
    """Analyse the query with empty stubs for `tables`, and raise UnknownTableError if any relation remains."""
    stub_template = "SELECT inline(CAST(NULL AS ARRAY<STRUCT<{}>>))"
    stubs = {
        name: stub_template.format(df.schema.toDDL()) for name, df in tables.items()
    }
    try:
        plan = (
            spark.sql(_prepend_ctes(query, stubs))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        unknown_tables = _STORED_RELATION.findall(plan)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        unknown_tables = [error.getMessageParameters()["relationName"]]
    if unknown_tables:
        raise UnknownTableError(
            f"Unknown table {unknown_tables[0].strip()}; given: {', '.join(sorted(tables))}"
        )
