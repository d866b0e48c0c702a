"""Report the status of a lake's snapshots from their manifests, without scanning data."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from snapmart.plans.ledger import CorrectionLedger
from snapmart.sources.lake import Lake


class SnapshotStatus(NamedTuple):
    """The status of one snapshot in one layer. `state` is one of:

    - `current`: complete and built from the current version of its upstream snapshot;
    - `stale`: complete, but an upstream layer has changed or silver has pending corrections;
    - `unfinished`: its write was interrupted, so readers skip it;
    - `missing`: present in an upstream layer but not in this one;
    - `streamed`: written by a stream, so never final.
    """

    layer: str
    snapshot_date: date
    state: str
    rows: int | None


def get_lake_status(lake: Lake) -> list[SnapshotStatus]:
    """Return the status of every snapshot in every layer.

    A backfill with `resume` makes all snapshots in its date range current.
    """
    statuses = []
    expected_dates = set()
    current_versions = set()
    for layer, table in lake.layers.items():
        partition_dates = table.dates()
        if table.is_streamed():
            statuses += [
                SnapshotStatus(layer, day, "streamed", None) for day in partition_dates
            ]
            continue
        manifests = table.receipts()
        uncorrected_snapshots = (
            CorrectionLedger(lake).lacking(manifests) if table is lake.silver else {}
        )
        expected_dates.update(partition_dates)
        for day in sorted(expected_dates):
            manifest = manifests.get(day)
            if manifest is None:
                state = "unfinished" if day in partition_dates else "missing"
            elif all(
                (day, version) in current_versions
                for source, version in manifest.built_from.items()
                if source in lake.layers
            ):
                state = "stale" if day in uncorrected_snapshots else "current"
                current_versions.add((day, manifest.version))
            else:
                state = "stale"
            statuses.append(
                SnapshotStatus(layer, day, state, manifest.rows if manifest else None)
            )
    return statuses
