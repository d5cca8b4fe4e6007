"""Finite-difference gradient checks for the neural network layers."""

from __future__ import annotations

import numpy as np
import pytest

from clickstrata.llm.layers import (
    GRU,
    LSTM,
    AttentionPooling,
    Bidirectional,
    Dense,
    Layer,
)


class Network(Layer):
    def __init__(self, rnn_class, rng):
        self.reader = Bidirectional(rnn_class, rng, 3, 2)
        self.attention = AttentionPooling(rng, 4)
        self.judge = Dense(rng, 4, 1, squashed=True)

    def __call__(self, inputs, mask):
        states, encoder_backward = self.reader(inputs, mask, training=True)
        pooled, attention_backward = self.attention(states, mask)
        outputs, head_backward = self.judge(pooled)
        return outputs, lambda gradient: encoder_backward(
            attention_backward(head_backward(gradient))
        )


@pytest.mark.parametrize("kind", [GRU, LSTM])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(1)
    network = Network(kind, rng)
    inputs = rng.normal(size=(5, 3, 2))
    mask = (np.arange(5)[:, None] < [5, 3]).astype(float)
    for parameter in network.parameters():
        parameter.value = rng.normal(size=parameter.value.shape)
    input_gradient = network(inputs, mask)[1](np.ones((1, 2)))

    for values, gradient in [
        (inputs, input_gradient),
        *[(param.value, param.gradient) for param in network.parameters()],
    ]:
        for index in np.ndindex(values.shape):
            baseline = network(inputs, mask)[0].sum()
            values[index] += 1e-7
            assert (network(inputs, mask)[0].sum() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("kind", [GRU, LSTM])
def test_padding_does_not_change_output(kind):
    rng = np.random.default_rng(2)
    network = Network(kind, rng)
    inputs = rng.normal(size=(6, 3, 1))
    padded_output = network(inputs, (np.arange(6)[:, None] < 4).astype(float))[0]
    assert padded_output == pytest.approx(network(inputs[:4], np.ones((4, 1)))[0])
