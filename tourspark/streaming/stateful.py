"""Per-key state kept across micro-batches.

Each processor receives one key's new rows of a micro-batch and its stored
state, handles the rows in ``seq`` order with the same step functions as the
batch jobs, stores the new state and emits one outcome row per input row.
State per key is a handful of numbers, and a key's rows per micro-batch are
bounded by the trigger size, so a hot key never gathers more than one batch.

Processors run under the row-based ``transformWithState``: most keys (a
sign-up's email) bring one or two rows per micro-batch, and building a pandas
frame per key would cost more than the step itself.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

FORM_FIELDS = ["full_name", "document", "phone", "dob", "nationality", "address"]
REGISTRATION_OUT = "seq long, email_norm string, outcome string, " + ", ".join(f"{c} string" for c in FORM_FIELDS)


class RegistrationProcessor(StatefulProcessor):
    """Register the sign-up with the lowest seq of an email that no customer holds; the others are duplicates.

    State per email: the seq registered so far.  When a lower one arrives later, it takes over
    and the earlier registration is reported once more, now as a duplicate.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", StructType([StructField("seq", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.first.get()[0] if self.first.exists() else None
        first = before
        nothing = dict.fromkeys(FORM_FIELDS)
        waiting = None
        for e in rows:
            form = {c: e[c] for c in FORM_FIELDS}
            if e.held or (first is not None and e.seq >= first):
                yield Row(seq=e.seq, email_norm=e.email_norm, outcome="duplicate_email", **form)
                continue
            if waiting is not None:
                yield Row(**{**waiting, "outcome": "duplicate_email"})
            first = e.seq
            waiting = {"seq": e.seq, "email_norm": e.email_norm, "outcome": "registered", **form}
        if waiting is None:
            return
        yield Row(**waiting)
        if before is not None:
            yield Row(seq=before, email_norm=waiting["email_norm"], outcome="duplicate_email", **nothing)
        self.first.update((first,))

    def close(self) -> None:
        pass
