"""Order the edges of small multigraphs so that each edge starts where the previous one ended.

This is Hierholzer's algorithm for Eulerian trails. It works on edge counts, so its time and memory
depend on the number of distinct edges, not on their multiplicity.
"""

import sys
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EdgeKey = tuple[str | None, str | None]

_RUN = pa.struct([(name, pa.int64()) for name in ("first_use", "position", "stride")])
_EDGE_RUNS = pa.struct(
    [("src", pa.string()), ("dst", pa.string()), ("runs", pa.list_(_RUN))]
)


def trail_runs(edges: Column, start: Column) -> Column:
    """Traverse an array of distinct ``edges`` (src, dst, count) in as few trails as possible.

    Ties are broken by edge order, and a closed walk begins at ``start``. Returns an array of
    (src, dst, runs). A run (first_use, position, stride) means that occurrence ``first_use`` of
    the edge is at ``position`` and subsequent occurrences follow every ``stride`` steps.
    """

    def group_runs_by_edge(graph: list[dict], start_node: str | None) -> list[tuple]:
        runs_by_edge = defaultdict(list)
        for run in walk({(e["src"], e["dst"]): e["count"] for e in graph}, start_node):
            runs_by_edge[run[:2]].append(run[2:])
        return [(*edge, runs) for edge, runs in runs_by_edge.items()]

    def walk_batch(graphs: pa.Array, starts: pa.Array) -> pa.Array:
        walks = [
            group_runs_by_edge(graph.as_py(), node.as_py())
            for graph, node in zip(graphs, starts)
        ]
        return pa.array(walks, pa.list_(_EDGE_RUNS))

    run_schema = "struct<first_use: long, position: long, stride: long>"
    edge_runs_schema = f"struct<src: string, dst: string, runs: array<{run_schema}>>"
    return F.arrow_udf(walk_batch, f"array<{edge_runs_schema}>")(edges, start)


def walk(
    counts: dict[EdgeKey, int], start: str | None
) -> Iterator[tuple[str, str, int, int, int]]:
    """Yield (src, dst, first_use, position, stride) runs for one graph; see :func:`trail_runs`."""
    use_counts, position = Counter(), 0
    for segment, repeats in _splice_cycles(
        _decompose_into_cycles(_balance_graph(counts)),
        [None, start, *(src for src, _ in counts)],
    ):
        edges = [edge for edge in segment if None not in edge]
        for offset, edge in enumerate(edges):
            yield *edge, use_counts[edge], position + offset, len(edges)
            use_counts[edge] += repeats
        position += repeats * len(edges)


def _balance_graph(counts: dict[EdgeKey, int]) -> dict[EdgeKey, int]:
    """Add edges via the dummy node None so that every node's in-degree equals its out-degree."""
    imbalance = Counter()
    for (src, dst), count in counts.items():
        imbalance[src] += count
        imbalance[dst] -= count
    dummy_edges = {
        (None, node) if n > 0 else (node, None): abs(n)
        for node, n in imbalance.items()
        if n
    }
    return dummy_edges | counts


def _decompose_into_cycles(
    remaining: dict[EdgeKey, int],
) -> list[tuple[list[EdgeKey], int]]:
    """Decompose a balanced graph into (simple cycle, repeat count) pairs. Mutates ``remaining``."""
    out_edges, cycles = defaultdict(deque), []
    for edge in remaining:
        out_edges[edge[0]].append(edge)
    for node in list(out_edges):
        path, offsets = [], {node: 0}
        while out_edges[node]:
            path.append(out_edges[node][0])
            node = path[-1][1]
            if (cycle_start := offsets.setdefault(node, len(path))) < len(path):
                path, cycle = path[:cycle_start], path[cycle_start:]
                cycles.append(
                    (cycle, repeats := min(remaining[edge] for edge in cycle))
                )
                offsets = {
                    path_node: i for path_node, i in offsets.items() if i <= cycle_start
                }
                for edge in cycle:
                    remaining[edge] -= repeats
                    if not remaining[edge]:
                        out_edges[edge[0]].popleft()
    return cycles


def _splice_cycles(
    cycles: list[tuple[list[EdgeKey], int]], starts: list[str | None]
) -> Iterator[tuple[list[EdgeKey], int]]:
    """Splice in each cycle where the walk first reaches it, branching only on its last repeat."""
    entry_points, visited = defaultdict(deque), set()
    for cycle_id, (cycle, _) in enumerate(cycles):
        offsets = {src: offset for offset, (src, _) in enumerate(cycle)}
        # A cycle through the dummy node is an open trail, so it must be entered at that node.
        for node in [None] if None in offsets else offsets:
            entry_points[node].append((cycle_id, offsets[node]))
    stack: list[tuple[str | None, EdgeKey | None]] = [
        (node, None) for node in reversed(starts)
    ]
    while stack:
        node, next_edge = stack[-1]
        if not entry_points[node]:
            stack.pop()
            if next_edge:
                yield [next_edge], 1
            continue
        cycle_id, offset = entry_points[node].popleft()
        if cycle_id not in visited:
            visited.add(cycle_id)
            cycle, repeats = cycles[cycle_id]
            rotated = cycle[offset:] + cycle[:offset]
            if repeats > 1:
                yield rotated, repeats - 1
            yield rotated[:1], 1
            stack += [(edge[0], edge) for edge in reversed(rotated[1:])]
