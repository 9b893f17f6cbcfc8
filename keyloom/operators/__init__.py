"""Table-level operators: keyed writes, joins, ranking and key reports."""

from keyloom.operators.checkpoint import checkpoint_dir, reliable_checkpoint
from keyloom.operators.conflicts import key_conflicts
from keyloom.operators.upsert import counter_merge, keyed_upsert, latest_per_key, partial_upsert

__all__ = [
    "checkpoint_dir", "counter_merge", "key_conflicts", "keyed_upsert",
    "latest_per_key", "partial_upsert",
    "reliable_checkpoint",
]
