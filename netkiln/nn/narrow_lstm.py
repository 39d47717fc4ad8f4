"""The peephole LSTM from ``layers``, optimized for narrow softsign layers where NumPy call overhead dominates.

Each timestep takes 14 calls forward and 4 backward. One matrix product computes all four gates from the token, bias,
hidden state and cell state. Gate weights are negated, so applying a gate is a division by ``1 + exp(z)``. Values that
share an operation are adjacent in memory, and all other work is vectorized over a *stage* (a block of timesteps).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A stage fits in the CPU cache. Sequences that end mid-stage are padded as long as that is cheaper than a new stage.
_STAGE_TOKENS = 512
_STAGE_PADDING = 32
_STAGE_POSITIONS = 128

_GATE_ORDER = np.array([1, 0, 2, 3])
_GATE_SIGNS = np.array([-1.0, -1.0, 1.0, -1.0])


def _split_stages(batch_sizes: list[int]) -> Iterator[range]:
    """Split the timesteps into stages, given the number of active sequences at each timestep."""
    start, padding = 0, 0
    for t, n in enumerate(batch_sizes):
        padding += batch_sizes[start] - n
        length = t - start
        if (
            padding > _STAGE_PADDING
            or length * batch_sizes[start] >= _STAGE_TOKENS
            or length == _STAGE_POSITIONS
        ):
            yield range(start, t)
            start, padding = t, 0
    yield range(start, len(batch_sizes))


def _swap_gates(columns: np.ndarray) -> np.ndarray:
    """Convert gate columns between (input, forget, candidate, output) and (-forget, -input, candidate, -output)."""
    swapped = (
        columns.reshape(len(columns), 4, -1).take(_GATE_ORDER, 1).reshape(columns.shape)
    )
    swapped *= _GATE_SIGNS.repeat(columns.shape[1] // 4)
    return swapped


def _slot_views(tape: np.ndarray, width: int) -> np.ndarray:
    """View the slots that follow the token vector and bias input in a tape of shape [timestep, value, sequence].

    The slots are the previous hidden and cell states, the candidate, the forget and input gate denominators, the
    candidate pre-activation, the output gate denominator, and the softsign of the new cell state.
    """
    return tape[:, -8 * width :].reshape(len(tape), 8, -1)


def _forward_stage(
    tape: np.ndarray, fused_weights: np.ndarray, output_peepholes: np.ndarray
) -> None:
    """Run the forward pass in place on a tape that holds the token vectors and the initial hidden and cell states."""
    width = len(fused_weights) // 4
    fan_in = fused_weights.shape[1]
    slots = _slot_views(tape, width)
    one = np.array(1.0)
    terms = forget_term, input_term = np.empty_like(slots[0, :2])
    io_views = (
        tape[:, :fan_in],
        tape[:, fan_in + width : -width],
        slots[1:, 0],
        slots[1:, 1],
    )
    slot_groups = slots[:, 3:5], slots[:, 2:5], slots[:, 1:3], slots[:, 6:]
    steps = zip(
        *io_views, *slot_groups, slots[:, 2], slots[:, 5], slots[:, 6], slots[:, 7]
    )
    add = np.add
    divide = np.divide
    exp = np.exp
    absolute = np.absolute
    for (
        x,
        z,
        hidden,
        cell,
        gates,
        cell_denoms,
        gated,
        hidden_denoms,
        candidate,
        z_candidate,
        output_gate,
        cell_act,
    ) in steps:
        fused_weights.dot(x, z)
        exp(gates, gates)
        absolute(z_candidate, candidate)
        add(cell_denoms, one, cell_denoms)
        divide(z_candidate, candidate, candidate)
        divide(gated, gates, terms)
        add(forget_term, input_term, cell)
        add(output_gate, np.multiply(output_peepholes, cell, forget_term), output_gate)
        exp(output_gate, output_gate)
        absolute(cell, cell_act)
        add(hidden_denoms, one, hidden_denoms)
        divide(cell, cell_act, cell_act)
        divide(cell_act, output_gate, hidden)


def _compute_local_derivatives(slots: np.ndarray, peepholes: np.ndarray) -> None:
    """Overwrite the last six slots of a finished stage with local derivatives while it is still in the CPU cache.

    These are the derivatives of the new cell state with respect to the previous one and the first three blocks of
    ``z``, and of the hidden state with respect to the fourth block and the cell state. They are computed in place on
    a copy in which each slot is contiguous.
    """
    by_slot = slots[:-1, 1:].swapaxes(0, 1).copy()
    gated = by_slot[:2]
    gates = by_slot[2:4]
    softsigns = by_slot[4::2]
    (
        dc_dforget,
        dc_dinput,
        forget_gate,
        input_gate,
        dc_dcandidate,
        output_gate,
        dh_dcell,
    ) = by_slot
    np.reciprocal(gates, gates)
    np.reciprocal(output_gate, output_gate)
    np.absolute(dc_dinput, dc_dcandidate)
    np.absolute(dh_dcell, dh_dcell)
    for softsign, gate in zip(softsigns, (input_gate, output_gate)):
        softsign -= 1.0
        softsign *= softsign
        softsign *= gate
    output_gate -= 1.0
    output_gate *= slots[1:, 0]
    gated *= gates
    input_gate -= 1.0
    dc_dinput *= input_gate
    dc_dforget *= np.subtract(forget_gate, 1.0, scratch := input_gate)
    forget_gate += np.multiply(dc_dforget, peepholes[0], scratch)
    forget_gate += np.multiply(dc_dinput, peepholes[1], scratch)
    dh_dcell += np.multiply(output_gate, peepholes[2], scratch)
    slots[:-1, 2], slots[:-1, 3:5], slots[:-1, 5:] = (
        forget_gate,
        gated.swapaxes(0, 1),
        by_slot[4:].swapaxes(0, 1),
    )


def _flatten_by_value(values: np.ndarray) -> np.ndarray:
    """Rearrange [timestep, value, sequence] into [value, token]."""
    return values.swapaxes(0, 1).reshape(values.shape[1], -1)


def narrow_lstm(
    weights: dict[str, np.ndarray],
    ids: np.ndarray,
    lengths: np.ndarray,
    vectors: np.ndarray,
    training: bool,
    epsilon: float,
):
    """Return each sequence's final hidden state and the ``backward`` function. All values are float64."""
    width = len(weights["r"])
    input_dim = vectors.shape[1]
    units = np.arange(width)
    fan_in = input_dim + 1 + 2 * width
    peephole_idx = fan_in - width + units, np.array([units, width + units])
    stacked = np.vstack(
        [weights["w"], weights["b"], weights["r"], np.zeros_like(weights["r"])]
    )
    stacked[peephole_idx] = weights["p"][:2]
    stacked, peepholes = _swap_gates(stacked), -weights["p"][[1, 0, 2]]
    fused_weights = np.ascontiguousarray(stacked.T)
    state_slice = slice(input_dim + 1, fan_in)

    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    last_steps = lengths[order] - 1
    batch_sizes = np.searchsorted(
        -last_steps, -np.arange(last_steps[0] + 2), "right"
    ).tolist()
    hidden = np.zeros((len(order), width))
    state = np.zeros((2 * width, len(order)))
    saved_stages = []
    with np.errstate(over="ignore"):
        for stage in _split_stages(batch_sizes[:-1]):
            n, n_remaining = batch_sizes[stage.start], batch_sizes[stage.stop]
            tokens = ids[
                starts[:n]
                + np.minimum(
                    np.arange(stage.start, stage.stop)[:, None], last_steps[:n]
                )
            ]
            tape, stage_peepholes = np.empty(
                (len(stage) + 1, fan_in + 6 * width, n)
            ), peepholes.repeat(n, axis=1)
            tape[:-1, :input_dim], tape[:, input_dim] = (
                vectors.take(tokens, 0).swapaxes(1, 2),
                1,
            )
            tape[0, state_slice] = state[:, :n]
            _forward_stage(tape, fused_weights, stage_peepholes[2])
            state = tape[-1, state_slice]
            if n_remaining < n:
                ended = np.arange(n_remaining, n)
                hidden[order[ended]] = tape[
                    last_steps[ended] + (1 - stage.start),
                    input_dim + 1 : fan_in - width,
                    ended,
                ]
            if training:
                _compute_local_derivatives(_slot_views(tape, width), stage_peepholes)
                saved_stages.append((stage, tokens, tape))

    def backward(d_y: np.ndarray, gradients: dict[str, np.ndarray]) -> np.ndarray:
        d_last = d_y[:, order]
        recurrent = np.ascontiguousarray(stacked[input_dim + 1 : fan_in - width])
        d_stacked = np.zeros(stacked.shape)
        d_output_peepholes = 0
        d_state = np.empty((2, width, 0))
        d_tokens = []
        for stage, tokens, tape in reversed(saved_stages):
            (length, n), derivs = tokens.shape, _slot_views(tape, width)[:-1, 2:]
            d_z = derivs[:, 1:5].reshape(length, -1, n)
            d_next_state = d_state
            d_state = np.full((2, width, n), epsilon)
            d_state[:, :, : d_next_state.shape[2]] += d_next_state
            d_hidden, (d_hidden_flat, d_cell_carry) = d_state[0], d_state.reshape(2, -1)
            steps = zip(
                reversed(stage),
                d_z[::-1],
                derivs[::-1, 4:],
                derivs[::-1, 5],
                derivs[::-1, :4],
            )
            for t, d_gates, hidden_derivs, d_cell, cell_derivs in steps:
                if (n_remaining := batch_sizes[t + 1]) < (n_active := batch_sizes[t]):
                    d_hidden[:, n_remaining:n_active] = d_last[:, n_remaining:n_active]
                hidden_derivs *= d_hidden_flat
                d_cell += d_cell_carry
                cell_derivs *= d_cell
                d_cell_carry = cell_derivs[0]
                recurrent.dot(d_gates, d_hidden)
            d_state[1] = d_cell_carry.reshape(width, n)
            d_z = _flatten_by_value(d_z)
            x = _flatten_by_value(tape[:, :fan_in])
            d_output_peepholes += np.vecdot(d_z[-width:], x[-width:, n:])
            d_stacked += x[:, :-n] @ d_z.T
            d_tokens.append(d_z.T @ fused_weights[:, :input_dim])

        d_stacked = _swap_gates(d_stacked)
        gradients["w"][:], gradients["b"][:] = (
            d_stacked[:input_dim],
            d_stacked[input_dim],
        )
        gradients["r"][:] = d_stacked[input_dim + 1 : fan_in - width]
        gradients["p"][:2], gradients["p"][2] = (
            d_stacked[peephole_idx],
            -d_output_peepholes,
        )
        token_ids = np.concatenate(
            [tokens for _, tokens, _ in reversed(saved_stages)], axis=None
        )
        flat_idx = (
            np.arange(vectors.size)
            .reshape(vectors.shape)
            .take(token_ids, 0)
            .reshape(-1)
        )
        return np.bincount(
            flat_idx, np.concatenate(d_tokens, axis=None), vectors.size
        ).reshape(vectors.shape)

    return hidden.T, backward
