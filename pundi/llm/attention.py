"""A small causal self-attention model over token classes, in numpy.

A text is scored in windows of ``WINDOW`` tokens that overlap by
``CONTEXT``: each token is predicted once, from all tokens of its window
before it. Windows of many texts are computed as one masked batch. The
frequent classes share one softmax with a gate to each level of rarer ones;
a level has a softmax of its own, computed only where one of its classes
occurs. Weights that are always applied one after the other are multiplied
first, so keys and values are never computed for each token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW, CONTEXT = 32, 8
STRIDE = WINDOW - CONTEXT
BATCH = 256
#: Classes, most frequent first, are cut here into levels; the first has a gate to each of the others.
CUTS = (63, 127, 191, 255, 383, 511, 767)
#: What query position may see: keys up to itself.
FUTURE = np.triu(np.full((STRIDE, WINDOW), -1e9, np.float32), CONTEXT + 1)

Weights = dict[str, np.ndarray]


def spans(n_classes: int) -> list[tuple[int, int]]:
    """First class of each level, and the one after its last."""
    cuts = [0, *(cut for cut in CUTS if cut < n_classes - 1), n_classes]
    return list(zip(cuts, cuts[1:]))


def new_weights(class_counts: np.ndarray, width: int = 16, hidden: int = 32, seed: int = 1) -> Weights:
    """Random weights; outputs start at the classes' frequencies, most frequent first.

    Inputs add a start and a padding class.
    """
    random = np.random.default_rng(seed)
    counts = class_counts + 1.0
    levels = {f"level{k}": counts[low:high] for k, (low, high) in enumerate(spans(len(counts)))}
    levels["level0"] = np.append(levels["level0"], [known.sum() for known in list(levels.values())[1:]])
    shapes = {"token": (len(counts) + 2, width), "place": (WINDOW, width), "query": (width, width),
              "key": (width, width), "value": (width, width), "own": (width, hidden), "seen": (width, hidden),
              "shift": (hidden,)} | {name: (hidden, len(known)) for name, known in levels.items()}
    weights = {name: random.normal(0, 0.3 if name == "token" else shape[0] ** -0.5, shape).astype(np.float32)
               for name, shape in shapes.items()}
    for name, known in levels.items():
        weights[name] *= 0.1
        weights[f"{name}_bias"] = np.log(known / known.sum()).astype(np.float32)
    return weights


def windows(classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (windows x WINDOW) and targets (windows x STRIDE, -1 past the end) of one text."""
    n = -(-len(classes) // STRIDE)
    inputs = np.full(CONTEXT + n * STRIDE, n_classes + 1, np.int64)
    inputs[CONTEXT] = n_classes
    inputs[CONTEXT + 1:CONTEXT + len(classes)] = classes[:-1]
    targets = np.full(n * STRIDE, -1, np.int64)
    targets[:len(classes)] = classes
    return np.lib.stride_tricks.sliding_window_view(inputs, WINDOW)[::STRIDE], targets.reshape(n, STRIDE)


def flat(values: np.ndarray) -> np.ndarray:
    """All positions of all windows as rows."""
    return values.reshape(-1, values.shape[-1])


def products(weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """What compares two states, and what takes the states seen to the hidden state."""
    compare = weights["query"] @ weights["key"].T * np.float32(len(weights["query"]) ** -0.5)
    return compare, weights["value"] @ weights["seen"]


def forward(weights: Weights, inputs: np.ndarray) -> tuple:
    """Hidden state of each target position as rows, last in a tuple of what the backward pass needs."""
    compare, take_over = products(weights)
    states = weights["token"].take(inputs, axis=0)
    states += weights["place"]
    last = flat(states[:, CONTEXT:])
    query = (last @ compare).reshape(len(inputs), STRIDE, -1)
    focus = query @ states.transpose(0, 2, 1)
    np.clip(focus, -60, 60, out=focus)  # before the mask, so that something is always seen
    focus += FUTURE
    np.exp(focus, out=focus)
    focus[inputs[:, 0] == len(weights["token"]) - 1, :, :CONTEXT] = 0  # nothing stands before a text
    focus /= focus @ np.ones((WINDOW, 1), focus.dtype)
    seen = flat(focus @ states)
    inner = last @ weights["own"]
    inner += seen @ take_over
    inner += weights["shift"]
    np.clip(inner, 0, None, out=inner)
    return states, last, query, focus, seen, inner


def choices(targets: np.ndarray, n_classes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each level with the rows where it is needed and what is right there; no rows for targets below zero."""
    (_, first), *others = spans(n_classes)
    level = np.searchsorted([low for low, _ in others], targets, "right")
    rows = np.flatnonzero(targets >= 0)
    yield 0, rows, np.where(level > 0, first - 1 + level, targets)[rows]
    for k, (low, _) in enumerate(others, 1):
        rows = np.flatnonzero(level == k)
        yield k, rows, targets[rows] - low


def level_scores(weights: Weights, k: int, hidden: np.ndarray) -> np.ndarray:
    """Scores of the choices of a level, bounded to what ``exp`` can hold."""
    scores = hidden @ weights[f"level{k}"]
    scores += weights[f"level{k}_bias"]
    return np.clip(scores, -80, 80, out=scores)


def log_chances(weights: Weights, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of every target; zero past the end of a text."""
    inner = forward(weights, inputs)[-1]
    result = np.zeros(len(inner), inner.dtype)
    for k, rows, right in choices(targets.ravel(), len(weights["token"]) - 2):
        scores = level_scores(weights, k, inner.take(rows, axis=0))
        chosen = scores[np.arange(len(rows)), right]
        np.exp(scores, out=scores)
        result[rows] += chosen - np.log(scores @ np.ones(scores.shape[1], scores.dtype))
    return result


def slopes(weights: Weights, inputs: np.ndarray, targets: np.ndarray) -> Weights:
    """Gradient of the mean negative log-probability of the targets."""
    states, last, query, focus, seen, inner = forward(weights, inputs)
    found, back = {}, np.zeros_like(inner)
    total = max(1, int(np.count_nonzero(targets >= 0)))
    for k, rows, right in choices(targets.ravel(), len(weights["token"]) - 2):
        hidden = inner.take(rows, axis=0)
        slope = level_scores(weights, k, hidden)
        np.exp(slope, out=slope)
        sums = slope @ np.ones(slope.shape[1], slope.dtype)
        slope[np.arange(len(rows)), right] -= sums
        share = 1 / sums / total  # applied to the narrow side of each product
        found |= {f"level{k}": (hidden * share[:, None]).T @ slope, f"level{k}_bias": share @ slope}
        back[rows] += slope @ weights[f"level{k}"].T * share[:, None]
    back *= inner > 0
    compare, take_over = products(weights)
    of_seen = back @ take_over.T
    of_focus = of_seen.reshape(query.shape) @ states.transpose(0, 2, 1)
    of_focus -= (of_seen * seen).sum(1).reshape(len(inputs), STRIDE, 1)
    of_focus *= focus
    of_query = flat(of_focus @ states)
    of_states = focus.transpose(0, 2, 1) @ of_seen.reshape(query.shape)
    of_states += of_focus.transpose(0, 2, 1) @ query
    of_states[:, CONTEXT:] += (back @ weights["own"].T + of_query @ compare.T).reshape(query.shape)
    of_compare, of_taken = last.T @ of_query * np.float32(len(compare) ** -0.5), seen.T @ back
    found |= {"shift": back.sum(0), "own": last.T @ back, "place": of_states.sum(0),
              "query": of_compare @ weights["key"], "key": of_compare.T @ weights["query"],
              "value": of_taken @ weights["seen"].T, "seen": weights["value"].T @ of_taken}
    order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
    present, starts = np.unique(inputs.ravel()[order], return_index=True)
    found["token"] = np.zeros_like(weights["token"])
    found["token"][present] = np.add.reduceat(flat(of_states).take(order, axis=0), starts)
    return found


def train(weights: Weights, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> tuple[Weights, int]:
    """Adam over batches of windows; returns new weights and the number of batches."""
    weights = {name: value.copy() for name, value in weights.items()}
    means = {name: np.zeros_like(value) for name, value in weights.items()}
    squares = {name: np.zeros_like(value) for name, value in weights.items()}
    step = 0
    for inputs, targets in batches:
        step += 1
        for name, slope in slopes(weights, inputs, targets).items():
            means[name] += 0.1 * (slope - means[name])
            squares[name] += 0.01 * (slope ** 2 - squares[name])
            weights[name] -= (rate * (means[name] / (1 - 0.9 ** step))
                              / (np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights, step
