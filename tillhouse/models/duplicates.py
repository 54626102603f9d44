"""Duplicate customer detection: accounts linked directly or transitively by email or phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import with_stage_boundary


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each customer's ``group_id`` (the lowest id in the group) and ``group_size``.

    Email matching is case-insensitive for ASCII letters. Phone numbers must match exactly.
    """
    components = connected_components(_build_contact_edges(customers))
    group_stats = components.groupBy("component").agg(
        F.expr("min(node) AS lowest_id"), F.expr("count(*) AS size")
    )
    customer_groups = components.join(
        with_stage_boundary(group_stats), "component"
    ).withColumnRenamed("node", "customer_id")
    return customers.join(customer_groups, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(lowest_id, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link customers sharing a contact to their lowest id, giving n - 1 edges for n customers."""
    contacts = (
        customers.withColumn("email", ascii_lower("email"))
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .filter("contact <> ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.expr("min(customer_id) AS target"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    return (
        contacts.join(with_stage_boundary(shared_contacts), ["kind", "contact"])
        .filter("customer_id <> target")
        .selectExpr("customer_id AS source", "target")
    )
