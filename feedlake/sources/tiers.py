"""Size-tiered compaction, which limits a table's folder count without a full rewrite per run."""

from pyspark.sql import DataFrame

from feedlake.sources.store import Table, Transaction

_MAX_FOLDERS = 16


def take_rows_to_compact(changes: Transaction, table: Table) -> DataFrame:
    """Remove and return the rows to compact (usually none). The next write must include them.

    At `_MAX_FOLDERS` or more, compact from the first folder no larger than all later ones combined.
    A row is only rewritten when its folder doubles in size, so write amplification is logarithmic.
    """
    folders = changes.folders(table)
    folders_to_compact = []
    if len(folders) >= _MAX_FOLDERS:
        sizes = [changes.usage(table, [folder]).num_bytes for folder in folders]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        folders_to_compact = folders[next(candidate_indices, len(folders)) :]
    changes.drop_folders(table, folders_to_compact)
    return changes.read_folders(table, folders_to_compact)
