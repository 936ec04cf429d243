"""Row-by-row reference implementations for verifying the Spark jobs that cannot be expressed in SQL."""

import csv
import io
import json
from copy import deepcopy

REQUIRED_FIELDS = {
    "member": ("name", "email"),
    "signal": ("symbol", "name", "ticker"),
    "group": ("name",),
}
OPTIONAL_FIELD_DEFAULTS = {
    "member": {"tags": []},
    "signal": {
        "enabled": True,
        "threshold_vol": 2.0,
        "threshold_spread": 3.0,
        "color": "#F97316",
    },
    "group": {"color": "#ff6207"},
}
PATCHABLE_FIELDS = {
    "signal": tuple(OPTIONAL_FIELD_DEFAULTS["signal"]),
    "group": ("name", "color", "signal_ids", "member_ids"),
}
UNIQUE_KEY = {
    "member": lambda row: row["email"].lower(),
    "signal": lambda row: row["symbol"].upper(),
    "group": lambda row: row["name"].lower(),
}
LIST_OPERATIONS = ("assign", "unassign", "subscribe", "unsubscribe")


class Registry:
    """In-memory registry table that applies changes sequentially. ``rows`` preserves the listing order."""

    def __init__(self, entity: str, initial_rows: list[dict], changes: list[dict]):
        self.entity = entity
        self.rows = {
            row[f"{entity}_id"]: row
            for row in sorted(deepcopy(initial_rows), key=lambda row: row["seq"])
        }
        self.used_ids = set(self.rows)
        self.assigned_by = {}
        entity_changes = sorted(
            (change for change in changes if change["entity"] == entity),
            key=lambda c: c["change_seq"],
        )
        self.outcomes = {
            change["change_seq"]: self._apply(deepcopy(change))
            for change in entity_changes
        }

    def table(self, columns: list[str]) -> list[tuple]:
        return [
            tuple(row.get(column) for column in columns) for row in self.rows.values()
        ]

    def _apply(self, change: dict) -> str:
        operation = change["verb"]
        target_id = change["target_id"]
        if operation == "create":
            return self._create(change)
        is_list_edit = (
            self.entity == "group"
            and operation in LIST_OPERATIONS
            and change.get("ref_id") is not None
        )
        if not (
            operation == "delete"
            or is_list_edit
            or (operation == "patch" and self.entity in PATCHABLE_FIELDS)
        ):
            return "invalid"
        if target_id not in self.rows:
            return "not_found"
        if operation == "delete":
            del self.rows[target_id]
        elif operation == "patch":
            provided_fields = [
                name
                for name in PATCHABLE_FIELDS[self.entity]
                if change.get(name) is not None
            ]
            self.rows[target_id].update(
                {name: change[name] for name in provided_fields}
            )
        else:
            self._edit_list(
                self.rows[target_id], operation, change["ref_id"], change["change_seq"]
            )
        return "applied"

    def _create(self, change: dict) -> str:
        target_id = change["target_id"]
        unique_key = UNIQUE_KEY[self.entity]
        is_reused_id = target_id in self.used_ids
        self.used_ids.add(target_id)
        row = {name: change.get(name) for name in REQUIRED_FIELDS[self.entity]}
        if is_reused_id or None in row.values():
            return "invalid"
        if unique_key(row) in map(unique_key, self.rows.values()):
            return "conflict"
        for name, default in OPTIONAL_FIELD_DEFAULTS[self.entity].items():
            row[name] = default if change.get(name) is None else change[name]
        if self.entity == "signal":
            row["symbol"] = unique_key(row)
        row.update({f"{self.entity}_id": target_id, "created_by": change["change_seq"]})
        self.rows[target_id] = {**row, "signal_ids": [], "member_ids": []}
        return "applied"

    def _edit_list(self, group: dict, operation: str, ref_id: str, seq: int) -> None:
        def remove_ref(row: dict, column: str) -> None:
            row[column] = [entry for entry in row[column] if entry != ref_id]

        if operation == "assign":
            for existing_group in self.rows.values():
                remove_ref(existing_group, "member_ids")
            group["member_ids"].append(ref_id)
            self.assigned_by[ref_id] = seq
        elif operation == "subscribe":
            group["signal_ids"] += [] if ref_id in group["signal_ids"] else [ref_id]
        else:
            remove_ref(group, "member_ids" if operation == "unassign" else "signal_ids")


def parse_csv_rows(text: str) -> list[list[str]]:
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    return [[cell.strip() for cell in row] for row in reader if row]


def import_uploads(
    members: list[dict], uploads: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    """Return (name, email, upload_id) for each new member in import order, and one report row per upload."""
    seen_emails = {member["email"].lower() for member in members} | {""}
    new_members, report = [], []
    for upload in sorted(uploads, key=lambda upload: upload["upload_id"]):
        header, *rows = parse_csv_rows(upload["csv_text"]) or [[]]
        previous_count = len(new_members)
        for row in rows:
            cells = dict(zip(map(str.lower, header), row + [""] * len(header)))
            email = next(
                filter(None, map(cells.get, ("email", "e-mail", "mail"))), ""
            ).lower()
            names = map(
                cells.get,
                ("name", "full name", "full_name", "username", "display name"),
            )
            if email not in seen_emails:
                seen_emails.add(email)
                new_members.append(
                    (
                        next(filter(None, names), email.partition("@")[0]),
                        email,
                        upload["upload_id"],
                    )
                )
        n_imported = len(new_members) - previous_count
        report.append(
            (
                upload["upload_id"],
                n_imported,
                len(rows) - n_imported,
                len(members) + len(new_members),
            )
        )
    return new_members, report


def publish(frame: str | None) -> tuple[str, str, dict] | None:
    """Parse a frame into (topic, key, event), dropping the ingestion timestamp. Return None if it is malformed."""
    try:
        envelope = json.loads(frame or "")
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    match envelope.get("stream", ""), envelope.get("data", envelope):
        case str(stream), dict(event):
            key = (
                event["s"]
                if isinstance(event.get("s"), str)
                else stream.partition("@")[0].upper()
            )
            event.pop("ingestion_timestamp", None)
            return (
                (
                    "market.book_ticker"
                    if stream.endswith("@bookTicker")
                    else "market.trades"
                ),
                key,
                event,
            )
    return None


def simulate_notifications(flagged_starts: set[int]) -> list[tuple[int, str]]:
    """Return the notifications for one alert by simulating every evaluation tick. Times are epoch seconds."""

    def is_firing(tick: int) -> bool:
        return all(
            {eval_time, eval_time - 30} & flagged_starts
            for eval_time in (tick, tick - 30, tick - 60)
        )

    notifications = []
    next_check_at = None
    last_sent_at = None
    for tick in range(min(flagged_starts), max(flagged_starts) + 600, 30):
        if next_check_at is None:
            next_check_at = tick + 30 if is_firing(tick) else None
        elif tick == next_check_at and not is_firing(tick):
            notifications += [] if last_sent_at is None else [(tick, "resolved")]
            next_check_at = last_sent_at = None
        elif tick == next_check_at:
            if last_sent_at is None or tick - last_sent_at >= 3600:
                notifications.append(
                    (tick, "firing" if last_sent_at is None else "repeat")
                )
                last_sent_at = tick
            next_check_at = tick + 300
    return notifications
