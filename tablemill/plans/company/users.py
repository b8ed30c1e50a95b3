"""Decoding, cleaning and summarising user accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.dates import (
    DEFAULT_AS_OF,
    birth_year_from_national_id,
    gender_from_national_id,
)
from tablemill.functions.text import normalize_name, full_name
from tablemill.operators.duplicates import (
    find_duplicate_names,
    suffix_duplicates,
    suffix_until_unique,
)
from tablemill.operators.maintenance import (
    append_rows,
    assign_identity,
    conform,
    delete_where,
)
from tablemill.operators.ordering import row_index
from tablemill.sources.tables import read_table, save_table
from tablemill.workspace import new_shared_path, run_concurrently

# The cleanup deletes accounts whose holders have this gender and were born before this year.
DELETED_GENDER = "Female"
DELETED_BORN_BEFORE = 1970


def user_id_decoding(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account holder's full name, with gender and birth year parsed from the national id."""
    accounts = with_name_and_gender(read_table(spark, data_dir, "user_accounts"))
    birth_year = birth_year_from_national_id("national_id", as_of).alias("birth_year")
    return accounts.select("account_id", "full_name", "gender", birth_year)


def duplicate_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate user names in descending order, ignoring case and trailing spaces."""
    duplicates = find_duplicate_names(
        read_table(spark, data_dir, "user_accounts"), ["user_name"], "account_count"
    )
    ranked = row_index(
        duplicates, [normalize_name("user_name").desc_nulls_last()], "place", start=1
    )
    return ranked.select("place", "user_name", "account_count")


def user_name_repair_until_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append numeric suffixes to duplicate user names until all are unique, counting renames per account."""
    return suffix_until_unique(
        read_table(spark, data_dir, "user_accounts"), "user_name", "account_id"
    )


def clean_users(
    spark: SparkSession,
    data_dir: str,
    new_accounts_path: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned accounts plus any new ones from a Parquet table, and return the mean age by gender."""
    accounts = read_table(spark, data_dir, "user_accounts")
    new_accounts = (
        None if new_accounts_path is None else spark.read.parquet(new_accounts_path)
    )
    publish_clean_accounts(
        accounts, new_accounts, output_dir or new_shared_path(spark, "users"), as_of
    )
    return average_age(accounts, new_accounts, as_of)


def with_name_and_gender(accounts: DataFrame) -> DataFrame:
    """Add the ``full_name`` and ``gender`` columns."""
    return accounts.withColumns(
        {
            "full_name": full_name("first_name", "last_name"),
            "gender": gender_from_national_id("national_id"),
        }
    )


def clean_accounts(
    accounts: DataFrame, new_accounts: DataFrame | None, as_of: date
) -> DataFrame:
    """Add name and gender, suffix duplicate user names, apply the deletion rule, then insert new accounts.

    ``new_accounts`` may contain any account column except the id. Its rows are assigned the next sequential ids,
    ordered by their column values, and are neither renamed nor deleted.
    """
    renamed = suffix_duplicates(
        with_name_and_gender(accounts), "user_name", "account_id"
    )
    retained_accounts = delete_where(renamed, _should_delete(as_of))
    if new_accounts is None:
        return retained_accounts
    new_with_ids = assign_identity(
        new_accounts, "account_id", new_accounts.columns, accounts
    )
    return append_rows(
        retained_accounts, with_name_and_gender(conform(new_with_ids, accounts))
    )


def publish_clean_accounts(
    accounts: DataFrame,
    new_accounts: DataFrame | None,
    output_dir: str,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the cleaned accounts to a new table, along with a table of the pre-cleanup duplicate user names."""
    duplicates = find_duplicate_names(accounts, ["user_name"], "account_count")
    _, cleaned = run_concurrently(
        accounts.sparkSession,
        lambda: save_table(duplicates, f"{output_dir}/duplicate_user_names"),
        lambda: save_table(
            clean_accounts(accounts, new_accounts, as_of),
            f"{output_dir}/clean_accounts",
        ),
    )
    return cleaned


def average_age(
    accounts: DataFrame, new_accounts: DataFrame | None, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the post-cleanup account count and mean age in whole years for each gender."""
    retained_accounts = delete_where(accounts, _should_delete(as_of))
    combined = (
        retained_accounts
        if new_accounts is None
        else append_rows(retained_accounts, new_accounts)
    )
    ages = with_name_and_gender(combined).withColumn(
        "age", as_of.year - birth_year_from_national_id("national_id", as_of)
    )
    mean_age = F.expr("int(sum(age) div nullif(count(age), 0)) AS average_age")
    return ages.groupBy("gender").agg(F.count("*").alias("account_count"), mean_age)


def _should_delete(as_of: date) -> Column:
    born_before_cutoff = (
        birth_year_from_national_id("national_id", as_of) < DELETED_BORN_BEFORE
    )
    return (
        gender_from_national_id("national_id") == DELETED_GENDER
    ) & born_before_cutoff
