"""Create a dirty copy of the sample tables with extra nulls, duplicate rows and skewed keys."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from almoner.entities import ENTITIES, INGESTION_METADATA
from almoner.sources.dataset import SCHEMAS

# Values assigned to a fraction of the rows to introduce skew. The national ID is synthetic.
_HOT_KEYS = {
    "individu": {"navs": "756.0000.0000.00"},
    "dossier": {"numero_individu": "IND-0000000001", "numero_dossier": "DOS-SHELTER"},
    "permis": {"numero_individu": "IND-0000000001"},
    "prestation": {"numero_individu": "IND-0000000001"},
}
_BUSY_SHARE = 0.08
_NULL_SHARE = 0.03
_REPEATED_SHARE = 0.03


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    rng = random.Random(7)
    for name in SCHEMAS:
        if (path := source_dir / f"{name}.parquet").exists():
            table = pq.read_table(path)
            if name in ENTITIES:
                table = pa.Table.from_pylist(
                    _inject_anomalies(table.to_pylist(), name, rng), table.schema
                )
            pq.write_table(table, target_dir / path.name)
    return target_dir


def copy_and_split_tables(
    source_dir: Path, target_dir: Path, tables_to_split: list[str], files: int
) -> Path:
    """Copy a directory of tables, randomly distributing the rows of each listed table across multiple files."""
    rng = random.Random(8)
    for path in source_dir.iterdir():
        table = pq.read_table(path)
        n_files = files if path.stem in tables_to_split else 1
        shuffled_indices = rng.sample(range(len(table)), len(table))
        (target_dir / path.name).mkdir()
        for i in range(n_files):
            pq.write_table(
                table.take(shuffled_indices[i::n_files]),
                target_dir / path.name / f"{i}.parquet",
            )
    return target_dir


def _inject_anomalies(
    rows: list[dict], table_name: str, rng: random.Random
) -> list[dict]:
    records = list({(row["_batch_id"], row["id"]): row for row in rows}.values())
    for row in records:
        for column in row:
            if column in _HOT_KEYS[table_name] and rng.random() < _BUSY_SHARE:
                row[column] = _HOT_KEYS[table_name][column]
            if column not in ("id", *INGESTION_METADATA) and rng.random() < _NULL_SHARE:
                row[column] = None
    records += rng.choices(records, k=int(len(records) * _REPEATED_SHARE))
    rng.shuffle(records)
    return records
