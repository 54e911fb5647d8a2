"""Registry of data quality rule sets, stored in the lake so that all subsequent jobs apply the same rules."""

import hashlib
from typing import Any

from pyspark.sql import DataFrame

from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import STANDARD_RULES
from assaylake.schemas import BOOLEAN, QUALITY_RULES, TEXT, concat_schemas, build_schema
from assaylake.sources.frames import create_local_df
from assaylake.sources.storage import Folder, Journal

# Rule migration steps: rows are staged, Silver is ready to receive them, and the migration is complete.
STAGED = "staged"
CLEARED = "cleared"
IN_FORCE = "in force"

_HISTORY_SCHEMA = concat_schemas(
    build_schema(adopted_at=TEXT, run_id=TEXT, status=TEXT),
    QUALITY_RULES,
    build_schema(is_applied=BOOLEAN),
)


class IncompleteRuleMigrationError(RuntimeError):
    """Raised when Silver and Quarantine are only partially migrated to a new rule set."""


class RuleSetRegistry:
    """A journal with one entry per rule migration step. Each entry stores the full rule set, not just its name."""

    def __init__(self, folder: Folder):
        self._journal = Journal(folder)

    def in_force(self) -> RuleSet:
        """Return the most recently recorded rule set, defaulting to the six standard rules."""
        return self._set_of(self._journal.last_number())

    def first_used_for(self, token: str) -> RuleSet:
        """Return the rule set pinned to ``token``, pinning the active one on first use."""
        tokens_dir = self._journal.folder / "tokens"
        file_name = f"{hashlib.sha256(token.encode()).hexdigest()}.json"
        if not (tokens_dir / file_name).exists():
            tokens_dir.write_json(file_name, {"entry": self._journal.last_number()})
        return self._set_of(tokens_dir.read_json(file_name)["entry"])

    def unfinished(self) -> dict[str, Any] | None:
        """Return the journal entry of the incomplete migration, if any."""
        entry = self._journal.last()
        return entry if entry and entry["step"] != IN_FORCE else None

    def require_settled(self) -> None:
        if entry := self.unfinished():
            raise IncompleteRuleMigrationError(
                f"the adoption of {entry['rule_set']['name']} has stopped; finish it first"
            )

    def record(self, migration: dict[str, Any], step: str) -> None:
        self._journal.append(migration | {"step": step})

    def history(self) -> DataFrame:
        """Return one row per migration and rule, oldest first. ``status`` is "replaced", "in force" or "unfinished"."""
        entries = map(self._journal.entry, range(1, self._journal.last_number() + 1))
        migrations = list({entry["id"]: entry for entry in entries}.values())
        rows = []
        for entry in migrations:
            status = (
                "replaced"
                if entry is not migrations[-1]
                else "unfinished" if self.unfinished() else IN_FORCE
            )
            rule_set, metadata = RuleSet.from_json(entry["rule_set"]), (
                entry["started_at"],
                entry["run_id"],
                status,
            )
            rows += [
                (*metadata, *rule, rule not in rule_set.skipped)
                for rule in rule_set.definitions
            ]
        return create_local_df(self._journal.folder.spark, rows, _HISTORY_SCHEMA)

    def _set_of(self, entry_no: int) -> RuleSet:
        return (
            RuleSet.from_json(self._journal.entry(entry_no)["rule_set"])
            if entry_no
            else RuleSet(None, STANDARD_RULES)
        )
