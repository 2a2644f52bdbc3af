"""Series in the same streaming state group track their averages and ordering independently."""

import pandas as pd
import pytest

from featurekiln.streaming.smoothing import STATE_DTYPES, _update_series_states


def test_single_call_updates_multiple_series_states():
    initial_states = pd.DataFrame(
        [(1, 1, 1, 9, 2.0), (1, None, 2, 3, 4.0)], columns=list(STATE_DTYPES)
    ).astype(STATE_DTYPES)
    ids = [5, 4, 1]
    runs = pd.DataFrame(
        {
            "item_nbr": [None, None, 2],
            "first_id": ids,
            "last_id": ids,
            "value": [8.0, 4.0, 6.0],
        }
    )
    runs = runs.assign(store_nbr=1, n_values=1)
    states, is_updated = _update_series_states(initial_states, runs, 0.5)
    assert states.fillna(-1).to_numpy().tolist() == [
        [1, 1, 1, 9, 2],
        [1, 2, 1, 1, 3],
        [1, -1, 4, 5, 6],
    ]
    assert is_updated.tolist() == [False, True, True]
    with pytest.raises(ValueError, match="load order"):
        _update_series_states(states, runs, 0.5)
