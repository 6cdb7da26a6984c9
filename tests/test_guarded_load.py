"""Refusals by declared constraints, on made-up clients and users."""

import pytest

from tablewright.operators.schema import CLIENT_ORG_DETAILS, USER_DETAILS, DeclaredColumn, DeclaredTable, check_constraints
from tablewright.plans.enrollment import guarded_load

CLIENTS = [(1, "one", True), (1, "one", True), (2, "two", None), (2, "zwei", None), (3, "x" * 51, None), (4, "é" * 50, None), (5, None, None)]
USERS = [
    ("a", "u", "f", "l", 1), ("a", "u", "f", "l", 1), ("A", "u", "f", "l", None), ("b", "u", "f", "l", 2), ("c", "u", "f", "l", 3),
    ("d", "u", "f", "l", 9), ("e", "u", "f", "l" * 51, 4), ("f", "1", "f", "l", 1), ("f", "2", "f", "l", 8), (None, "u", "f", "l", 5),
    (None, "v", "f", "l", 5), ("g", None, None, None, 5), ("h" * 101, "u", "f", "l", 1),
]


@pytest.fixture()
def loaded(spark, scratch_dir):
    clients = guarded_load(spark.createDataFrame(CLIENTS, "ClientID int, ClientName string, IsPredicted boolean"), CLIENT_ORG_DETAILS,
                           f"{scratch_dir}/clients")
    users = guarded_load(spark.createDataFrame(USERS, "UserId string, UserName string, FirstName string, LastName string, ClientID int"),
                         USER_DETAILS, f"{scratch_dir}/users", {"ClientOrgDetails": ("client", clients[0])})
    return clients, users


def test_refusals_follow_references(loaded):
    (clients, refused_clients), (users, refused_users) = loaded
    assert sorted(r.ClientID for r in clients.collect()) == [1, 4, 5]
    assert sorted((r.ClientID, r.ClientName[:4], r.reasons) for r in refused_clients.collect()) == [
        (2, "two", ["repeated_key"]), (2, "zwei", ["repeated_key"]), (3, "xxxx", ["too_long"])]
    assert sorted(r.UserId for r in users.collect()) == ["A", "a", "g"]
    assert sorted(((r.UserId or "")[:3], r.UserName, r.reasons) for r in refused_users.collect()) == [
        ("", "u", ["null_key"]), ("", "v", ["null_key"]), ("b", "u", ["unknown_client"]), ("c", "u", ["unknown_client"]),
        ("d", "u", ["unknown_client"]), ("e", "u", ["too_long"]), ("f", "1", ["repeated_key"]),
        ("f", "2", ["repeated_key", "unknown_client"]), ("hhh", "u", ["too_long"])]


def test_declared_not_null_columns_are_checked(spark):
    table = DeclaredTable("Regions", (DeclaredColumn("id", "int", not_null=True), DeclaredColumn("name", "text", not_null=True)), primary_key=("id",))
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, None)], "id int, name string")
    found = {r.id: r.reasons for r in check_constraints(rows, table).collect()}
    assert found == {1: [], 2: ["null_value"], None: ["null_key", "null_value"]}
