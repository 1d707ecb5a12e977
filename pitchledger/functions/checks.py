"""Building blocks for strict validation of JSON values stored as Spark variants.

Spark's casts are lenient: ``"1"``, ``1.5`` and ``true`` all become the integer 1. Checks therefore inspect the type
with ``schema_of_variant`` first. A missing key is SQL null, while a JSON null is a variant of type VOID.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Check:
    """A validation rule: the SQL predicate that rejects a document, and the error details to report."""

    fails: str
    code: str
    location: str
    complaint: str


def first_failure(checks: Iterable[Check]) -> str:
    """Build SQL for the first failed check's [code, location, message]. Checks may assume earlier ones passed."""
    cases = (
        f"WHEN {c.fails} THEN array('{c.code}', '{c.location}', '{c.complaint}')"
        for c in checks
    )
    return f"CASE {' '.join(cases)} END"


@dataclass(frozen=True)
class VariantField:
    """A document field. ``sql`` extracts its variant, ``typed`` its cast value, and ``location`` names it in errors.

    It is validated only where the predicate ``applies`` is true. An ``optional`` field may be missing or null.
    """

    sql: str
    typed: str
    location: str
    optional: bool = False
    applies: str | None = None

    def reject_if(self, condition: str, code: str, message: str) -> list[Check]:
        guards = [self.applies, self.optional and f"{variant_type(self.sql)} != 'VOID'"]
        return [
            Check(
                " AND ".join([*filter(None, guards), f"({condition})"]),
                code,
                self.location,
                message,
            )
        ]

    def is_shaped(self, type_predicate: str, expected_type: str) -> list[Check]:
        """Build checks that the value is present, unless optional, and satisfies ``type_predicate``."""
        missing_checks = self.reject_if(
            f"{self.sql} IS NULL", "missing_field", "is missing"
        )
        type_checks = self.reject_if(
            f"NOT ({type_predicate})", "wrong_type", f"must be {expected_type}"
        )
        return type_checks if self.optional else missing_checks + type_checks

    def is_container(self, type_predicate: str, expected_type: str) -> list[Check]:
        """Like ``is_shaped`` for an object or array, but skip the expensive extraction when the type is valid."""
        missing_check, type_check = self.is_shaped(type_predicate, expected_type)
        return [
            replace(
                missing_check, fails=f"{type_check.fails} AND {missing_check.fails}"
            ),
            type_check,
        ]

    def is_text(self) -> list[Check]:
        return self.is_shaped(
            f"{variant_type(self.sql)} = 'STRING' AND {self.typed} != ''",
            "a non-empty string",
        )

    def is_integer(self, bounds: tuple[int, int] | None = None) -> list[Check]:
        checks = self.is_shaped(
            f"{variant_type(self.sql)} = 'BIGINT'", "a 64-bit integer"
        )
        return checks + self._is_within(bounds) if bounds else checks

    def is_number(self, bounds: tuple[int, int]) -> list[Check]:
        is_numeric = f"substring_index({variant_type(self.sql)}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        return self.is_shaped(is_numeric, "a number") + self._is_within(bounds)

    def _is_within(self, bounds: tuple[int, int]) -> list[Check]:
        return self.reject_if(
            f"NOT {within(self.typed, bounds)}",
            "out_of_range",
            "must be {} to {}".format(*bounds),
        )


def within(value: str, bounds: tuple[int, int]) -> str:
    return f"({value} >= {bounds[0]} AND {value} <= {bounds[1]})"


def variant_type(variant: str) -> str:
    """Build SQL for a variant's type: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<...> or ARRAY<...>."""
    return f"schema_of_variant({variant})"
