"""Cutting a polygon by a rectangle into valid polygons.

The polygon is cut by one side of the rectangle after the other. A side's line cuts
rings into open chains. Seen along the line, the inside of the polygon lies between
the first and second cut, the third and fourth, and so on, so joining the chains'
ends in these pairs gives closed rings that never run back on themselves, also when a
concave polygon falls into several parts.
"""

from __future__ import annotations

Point = tuple[float, float]
Ring = list[Point]


def signed_area(ring: Ring) -> float:
    """Area of a closed ring, positive when it runs counter-clockwise."""
    x0, y0 = ring[0]
    return sum((ax - x0) * (by - y0) - (bx - x0) * (ay - y0) for (ax, ay), (bx, by) in zip(ring, ring[1:])) / 2


def cut_by_line(rings: list[Ring], axis: int, at: float, side: int) -> list[Ring]:
    """The part of closed ``rings`` where ``side * (coordinate - at)`` is positive; ``side`` is 1 or -1.

    A vertex on the line counts as beyond it. Cuts at the same place are put in the order
    that they have just inside the line.
    """
    kept: list[Ring] = []
    chains: list[Ring] = []
    ends: list[tuple[float, float, int, int]] = []  # place on the line, direction inwards, chain, which end
    for ring in rings:
        inside = [side * (point[axis] - at) > 0 for point in ring]
        if all(inside):
            kept.append(ring)
        if all(inside) or not any(inside):
            continue
        start = next(i for i in range(len(ring) - 1) if not inside[i] and inside[i + 1])
        order = [*range(start, len(ring) - 1), *range(start + 1)]
        for i, j in zip(order, order[1:]):
            a, b = ring[i], ring[j]
            if inside[i] != inside[j]:
                inner, outer = (a, b) if inside[i] else (b, a)
                slope = (inner[1 - axis] - outer[1 - axis]) / (inner[axis] - outer[axis])
                place = outer[1 - axis] + slope * (at - outer[axis])
                cut = (at, place) if axis == 0 else (place, at)
                if inside[j]:
                    chains.append([cut])
                else:
                    chains[-1].append(cut)
                ends.append((place, side * slope, len(chains) - 1, int(inside[i])))
            if inside[j]:
                chains[-1].append(b)
    ends.sort()
    partner = {}
    for one, other in zip(ends[::2], ends[1::2]):
        partner[one[2:]], partner[other[2:]] = other[2:], one[2:]
    free = set(range(len(chains)))
    while free:
        first = min(free)
        ring, chain, end = [], first, 0
        while chain in free:
            free.remove(chain)
            ring += chains[chain] if end == 0 else chains[chain][::-1]
            chain, end = partner[chain, 1 - end]
        ring.append(ring[0])
        kept.append([point for i, point in enumerate(ring) if i == 0 or point != ring[i - 1]])
    return kept


def holds(ring: Ring, x: float, y: float) -> bool:
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def clip_to_box(parts: list[list[Ring]], x0: float, y0: float, x1: float, y1: float,
                least_area: float = 0.0) -> list[list[Ring]]:
    """Components of a polygon inside a rectangle, each a clockwise shell and counter-clockwise holes.

    ``parts`` holds components whose first ring is the shell; the direction of their
    rings does not matter. Rings of ``least_area`` or less are left out.
    """
    clipped = []
    for part in parts:
        rings = [ring if (signed_area(ring) > 0) == (i > 0) else ring[::-1] for i, ring in enumerate(part)]
        for axis, at, side in ((0, x0, 1), (0, x1, -1), (1, y0, 1), (1, y1, -1)):
            rings = cut_by_line(rings, axis, at, side)
        areas = [(signed_area(ring), ring) for ring in rings]
        shells = [[ring] for area, ring in areas if area < -least_area]
        for area, hole in areas:
            if area > least_area and shells:
                # Most of a hole's vertices lie inside its own shell and at most single ones touch another.
                max(shells, key=lambda shell: sum(holds(shell[0], x, y) for x, y in hole)).append(hole)
        clipped += shells
    return clipped
