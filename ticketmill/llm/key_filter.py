"""A Bloom filter over 64-bit hashes, used to drop non-matching join keys before a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.functions import expr

from ticketmill.llm.staging import Counted

KEYS_PER_CELL = 4
MAX_CELLS = 1 << 22
CELLS_PER_BLOCK = 1 << 14
# Shifts that extract a key's three bit positions and the index of the 64-bit cell that holds them.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter over a table's `key` column. Once it reaches `MAX_CELLS`, more keys mean more false positives."""

    cells: Broadcast

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table. There are no false negatives."""
        cells = self.cells.value[(keys >> _CELL_SHIFT) & (len(self.cells.value) - 1)]
        matches = 1
        for shift in _BIT_SHIFTS:
            matches &= cells >> ((keys >> shift) & 63)
        return matches == 1


def build_key_filter(table: Counted) -> KeyFilter:
    """Build the filter in blocks on the executors, then broadcast it once so task closures don't carry a copy."""
    n_cells = min(1 << (table.count // KEYS_PER_CELL).bit_length(), MAX_CELLS)
    block_size = min(n_cells, CELLS_PER_BLOCK)

    def build_block(block_cells: pa.Table) -> pa.Table:
        cell_indices = block_cells["cell"].to_numpy()
        block = np.zeros(block_size, np.int64)
        block[cell_indices % block_size] = block_cells["bits"].to_numpy()
        return pa.table(
            {
                "start": [cell_indices[0] // block_size * block_size],
                "block": [block.tobytes()],
            }
        )

    cell_col = expr(f"shiftright(key, {_CELL_SHIFT}) & {n_cells - 1} AS cell")
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cells_df = table.rows.groupBy(cell_col).agg(expr(f"bit_or({bitmask_expr}) AS bits"))
    cells_by_block = cells_df.selectExpr(
        "*", f"cell DIV {block_size} AS block_no"
    ).groupBy("block_no")
    cells = np.zeros(n_cells, np.int64)
    for start, block in cells_by_block.applyInArrow(
        build_block, "start long, block binary"
    ).collect():
        cells[start : start + block_size] = np.frombuffer(block, np.int64)
    return KeyFilter(table.rows.sparkSession.sparkContext.broadcast(cells))
