"""Groups of ejections linked by references in analysts' notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import has_ejection_id
from heliofeed.operators.components import find_component_roots
from heliofeed.operators.ejections import EJECTION_KEY
from heliofeed.operators.grouping import with_group_aggregates
from heliofeed.session import pin

# Matches an ejection ID referenced in a note.
EJECTION_ID_PATTERN = "EJ-[0-9]{8}-[0-9]{8}"


def find_linked_groups(analyses: DataFrame) -> DataFrame:
    """Return the minimum ID and the size of each ejection's connected component.

    References in notes form the edges. References to IDs that have no analysis are ignored.
    """
    mentioned_ids_sql = f"IF(contains(note, 'EJ-'), regexp_extract_all(note, '{EJECTION_ID_PATTERN}', 0), array())"
    # Add a self-reference for every ejection to mark its ID as known.
    mentions_df = pin(
        analyses.filter(has_ejection_id())
        .selectExpr(
            EJECTION_KEY,
            f"explode(array_append({mentioned_ids_sql}, {EJECTION_KEY})) AS named",
        )
        .distinct()
    )
    edges_df = with_group_aggregates(
        mentions_df,
        "named",
        EJECTION_KEY,
        F.expr(f"bool_or(named = {EJECTION_KEY}) AS is_known"),
    ).filter("is_known")
    roots_df = find_component_roots(edges_df, EJECTION_KEY, "named").withColumnRenamed(
        "node", EJECTION_KEY
    )
    sizes_df = with_group_aggregates(
        roots_df, "parent", EJECTION_KEY, F.expr("count(*) + 1 AS group_size")
    )
    members_df = sizes_df.selectExpr(
        f"explode(array({EJECTION_KEY}, parent)) AS {EJECTION_KEY}",
        "parent",
        "group_size",
    )
    singletons_df = mentions_df.filter(f"named = {EJECTION_KEY}").selectExpr(
        EJECTION_KEY, "named", "1L"
    )
    return (
        members_df.union(singletons_df)
        .groupBy(EJECTION_KEY)
        .agg(F.expr("min(parent) AS group_id"), F.expr("max(group_size) AS group_size"))
    )
