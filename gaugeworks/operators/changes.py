"""Row-level diff between two versions of a table with no enforced primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import checkpoint


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows present in only one version, with their ``change`` type.

    The type is ``revised_from`` or ``revised_to`` if the other version has a row with the same
    ``keys``, and ``removed`` or ``added`` otherwise. Comparisons are null-safe.
    """
    combined = old_df.selectExpr("*", "false AS _new").unionByName(
        new_df.selectExpr("*", "true AS _new")
    )
    distinct_rows = checkpoint(
        combined.groupBy(new_df.columns).agg(
            expr("bool_or(NOT _new) AS _old"), expr("bool_or(_new) AS _new")
        )
    )
    key_presence = distinct_rows.groupBy(*keys).agg(
        expr("bool_or(_old) AND bool_or(_new) AS _lasting")
    )
    change_type_sql = """
        CASE WHEN _lasting THEN if(_new, 'revised_to', 'revised_from')
             ELSE if(_new, 'added', 'removed') END AS change"""
    changed_rows = balanced_join(
        distinct_rows.filter("_old != _new"), key_presence, keys
    )
    return changed_rows.selectExpr(change_type_sql, *new_df.columns)
