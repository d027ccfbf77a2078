"""Fault injection helpers for streaming tests."""

from pathlib import Path


def failing(batch, load_id):
    raise OSError("disk full")


def delete_last_commit(work_dir: Path) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits_dir in work_dir.glob("progress/*/checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
