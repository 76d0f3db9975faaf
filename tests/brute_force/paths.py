"""Reference channel removal effects, computed by re-solving the Markov chain for each removed channel."""

from collections import defaultdict
from itertools import pairwise

import numpy as np


def compute_removal_effects(visits, target_channels=None):
    """Compute removal effects from (visitor, visit id, channel, revenue) tuples for `target_channels` (default: all)."""
    open_paths, paths = defaultdict(list), []
    for visitor, _, channel, revenue in sorted(visits, key=lambda visit: visit[:2]):
        open_paths[visitor].append((channel,))
        if revenue > 0:
            paths.append(["start", *open_paths.pop(visitor), "won"])
    paths += [["start", *path, "lost"] for path in open_paths.values()]
    channels = {(visit[2],) for visit in visits}
    state_index = {
        state: i for i, state in enumerate(["start", "won", "lost", *channels])
    }
    transitions = np.zeros((len(state_index), len(state_index)))
    for path in paths:
        for source, target in pairwise(path):
            transitions[state_index[source], state_index[target]] += 1
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)

    def compute_conversion_prob(removed_channel=None):
        matrix = transitions.copy()
        if removed_channel:
            matrix[:, state_index[removed_channel]] = 0
        return float(
            np.linalg.inv(np.eye(len(state_index)) - matrix)[
                state_index["start"], state_index["won"]
            ]
        )

    baseline = compute_conversion_prob()
    removal_probs = {
        channel: compute_conversion_prob(channel)
        for channel in channels
        if not target_channels or channel[0] in target_channels
    }
    return [
        (*channel, baseline, prob, 1 - prob / baseline if baseline else None)
        for channel, prob in removal_probs.items()
    ]
