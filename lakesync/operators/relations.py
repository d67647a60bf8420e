"""Checks across the replicated objects: contacts and the accounts they belong to.

A tenth of contacts (or more) can belong to one account, so contact rows are never shuffled by
``AccountId``: they are first reduced per account (map-side combine absorbs the hot key), and
only the per-account result meets the account side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.history import latest_versions, live_records
from lakesync.session import staged
from lakesync.sources.tables import read


def account_status(accounts: DataFrame) -> DataFrame:
    """Per account Id: its latest Name and whether that version is live."""
    return latest_versions(accounts, ["Name", "IsDeleted", "SystemModstamp"]).select(
        F.col("Id").alias("AccountId"), F.col("Name").alias("account_name"),
        (~F.col("IsDeleted")).alias("account_live"))


def orphan_contacts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live contacts whose account is missing, unknown or deleted.

    Contacts are reduced to their latest versions once and joined to each account's latest
    state by account id. A heavily shared account id makes that join skewed; adaptive execution
    splits the oversized partition of the contact side. It can do so because the account states
    are written first: an aggregate just below the join would need its partitions whole.
    """
    live = live_records(contacts, ["AccountId", "IsDeleted", "SystemModstamp"]).select("Id", "AccountId")
    j = live.join(staged(account_status(accounts), "account-status"), "AccountId", "left")
    reason = (F.when(F.col("AccountId").isNull(), F.lit("no_account"))
              .when(F.col("account_live").isNull(), F.lit("unknown_account"))
              .when(~F.col("account_live"), F.lit("deleted_account")))
    return j.select("Id", "AccountId", reason.alias("reason")).where(F.col("reason").isNotNull())


def account_contact_rollup(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live contacts and bounced ones per account id, with the account's name and state."""
    live = live_records(contacts, ["AccountId", "IsEmailBounced", "IsDeleted", "SystemModstamp"])
    per_account = live.where(F.col("AccountId").isNotNull() & (F.col("AccountId") != "")).groupBy("AccountId").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("IsEmailBounced")).alias("bounced"))
    j = per_account.join(account_status(accounts), "AccountId", "left")
    return j.select("AccountId", "contacts", "bounced", "account_name",
                    F.coalesce(F.col("account_live"), F.lit(False)).alias("account_live"))


def normalized_email(c):
    """E-mail address compared without case and surrounding white space (Unicode rules)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def duplicate_contact_emails(contacts: DataFrame) -> DataFrame:
    """Addresses held by two or more live contacts, with those contacts' ids."""
    live = live_records(contacts, ["Email", "IsDeleted", "SystemModstamp"])
    norm = live.select("Id", normalized_email(F.col("Email")).alias("email")).where(
        F.col("email").isNotNull() & (F.col("email") != ""))
    g = norm.groupBy("email").agg(F.count(F.lit(1)).alias("contacts"), F.array_sort(F.collect_list("Id")).alias("ids"))
    return g.where(F.col("contacts") >= 2)


# ---------------------------------------------------------------- reports over a data folder


def orphan_contacts_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_contacts(read(spark, root, "contact_src"), read(spark, root, "account_src"))


def account_contact_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return account_contact_rollup(read(spark, root, "contact_src"), read(spark, root, "account_src"))


def duplicate_contact_emails_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_contact_emails(read(spark, root, "contact_src"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = "QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) = 1"

ORPHAN_CONTACTS_SQL = f"""
WITH c AS (SELECT * FROM (SELECT * FROM contact_src {_LATEST}) WHERE NOT IsDeleted),
a AS (SELECT * FROM account_src {_LATEST})
SELECT c.Id, c.AccountId,
       CASE WHEN c.AccountId IS NULL THEN 'no_account' WHEN a.Id IS NULL THEN 'unknown_account' ELSE 'deleted_account' END AS reason
FROM c LEFT JOIN a ON a.Id = c.AccountId
WHERE c.AccountId IS NULL OR a.Id IS NULL OR a.IsDeleted
"""

ACCOUNT_CONTACT_ROLLUP_SQL = f"""
WITH c AS (SELECT * FROM (SELECT * FROM contact_src {_LATEST}) WHERE NOT IsDeleted AND AccountId IS NOT NULL AND AccountId <> ''),
a AS (SELECT * FROM account_src {_LATEST}),
g AS (SELECT AccountId, count(*) AS contacts, count(*) FILTER (WHERE IsEmailBounced) AS bounced FROM c GROUP BY AccountId)
SELECT g.AccountId, g.contacts, g.bounced, a.Name AS account_name, coalesce(NOT a.IsDeleted, false) AS account_live
FROM g LEFT JOIN a ON a.Id = g.AccountId
"""
