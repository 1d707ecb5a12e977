"""Select the authoritative (owner) file when several files claim the same match id.

The owner is the file in the highest-ranked batch, with ties broken by the greatest path. Validity and timestamps
are ignored, so an invalid correction is reported rather than silently falling back to the original.
"""

from pyspark.sql import DataFrame

from pitchledger.distributed.skew import last_row_per_key, skew_join


def select_owner_files(claims: DataFrame) -> DataFrame:
    """Return the owner file for each non-null ``claim``: the last one by ``batch_rank`` and ``path``."""
    return last_row_per_key(
        claims.where("claim IS NOT NULL"), "claim", ["batch_rank", "path"]
    )


def assign_file_roles(claims: DataFrame) -> DataFrame:
    """Classify each file as the owner of its match, shadowed by the owner, or unreadable."""
    owners = select_owner_files(claims).selectExpr("claim", "path AS owner_path")
    role_sql = "CASE WHEN claim IS NULL THEN 'unreadable' WHEN path = owner_path THEN 'owner' ELSE 'shadowed' END"
    claims_with_owner = skew_join(claims, owners, ["claim"], "left")
    return claims_with_owner.selectExpr(
        "path", "claim AS match_id", f"{role_sql} AS role", "owner_path"
    )
