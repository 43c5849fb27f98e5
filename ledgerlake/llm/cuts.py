"""Minimum cuts of small graphs whose nodes are all tied to a source, a sink, or both."""

from __future__ import annotations

from collections import deque


def source_side(ties: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    ``ties[i]`` is node i's capacity to the source, or to the sink if negative
    (both at once only ever add their lesser one to the cut). Edges (i, j,
    capacity) go both ways. Nodes without a reason to be with the sink stay
    with the source. A node whose tie outweighs all its edges is decided alone;
    only the others enter the flow.
    """
    n = len(ties)
    near: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        if a != b:
            near[a][b] = near[a].get(b, 0) + capacity
            near[b][a] = near[b].get(a, 0) + capacity
    ties, side = list(ties), [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(ties[i]) >= sum(near[i].values()):
            side[i] = ties[i] >= 0
            for j, capacity in near[i].items():
                del near[j][i]
                if side[j] is None:
                    ties[j] += capacity if side[i] else -capacity
                    waiting.append(j)
            near[i] = {}
    open_nodes = [i for i in range(n) if side[i] is None]
    if open_nodes:
        reaches_sink = _flow({i: ties[i] for i in open_nodes}, {i: near[i] for i in open_nodes})
        for i in open_nodes:
            side[i] = i not in reaches_sink
    return side


def _flow(ties: dict[int, int], room: dict[int, dict[int, int]]) -> set[int]:
    """Pushes a maximum flow from positive to negative ties; the nodes from which the sink can still be reached.

    Each phase numbers nodes by their distance to the sink and fills shortest
    ways, each arc tried once. ``ties`` and ``room`` hold what capacity remains.
    """
    while True:
        far = {i: 1 for i, tie in ties.items() if tie < 0}
        queue = deque(far)
        while queue:
            j = queue.popleft()
            for i in room[j]:
                if i not in far and room[i][j] > 0:
                    far[i] = far[j] + 1
                    queue.append(i)
        starts = [i for i, tie in ties.items() if tie > 0 and i in far]
        if not starts:
            return set(far)
        ways = {i: iter(room[i]) for i in far}
        for start in starts:
            path = [start]
            while path and ties[start] > 0:
                i = path[-1]
                if far[i] == 1 and ties[i] < 0:
                    amount = min([ties[start], -ties[i], *(room[a][b] for a, b in zip(path, path[1:]))])
                    ties[start] -= amount
                    ties[i] += amount
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= amount
                        room[b][a] += amount
                    path = [start]
                    continue
                step = next((j for j in ways[i] if far.get(j) == far[i] - 1 and room[i][j] > 0), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)
