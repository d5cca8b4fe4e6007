"""Neural network layers shared by the classifiers.

Arrays have shape (features, batch), or (time, features, batch) for sequences. Calling a layer runs the forward pass and
returns the output and a backward function. That function takes the gradient of the loss with respect to the output,
stores the parameter gradients, and returns the gradient with respect to the input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FLOAT = np.float32
Backward = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Parameter:
    """Trainable weights optimized with Adam (Kingma and Ba, 2015)."""

    def __init__(self, value: np.ndarray):
        self.value = value.astype(FLOAT)
        self.gradient = 0.0
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def learn(self, learning_rate: float, weight_decay: float) -> None:
        """Apply one optimizer step using the stored gradient."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * self.gradient
        self._square = 0.99 * self._square + 0.01 * self.gradient**2
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.99**self._steps)
        self.value -= learning_rate * (
            first_moment / (np.sqrt(second_moment) + 1e-8) + weight_decay * self.value
        )


class Layer:
    """Base class for layers that hold parameters or sublayers as attributes."""

    def parameters(self) -> list[Parameter]:
        """Return the parameters of this layer and, recursively, of its sublayers."""
        direct_params = [
            attr for attr in vars(self).values() if isinstance(attr, Parameter)
        ]
        return direct_params + [
            param
            for attr in vars(self).values()
            if isinstance(attr, Layer)
            for param in attr.parameters()
        ]

    def learn(self, learning_rate: float, weight_decay: float = 0.01) -> None:
        """Update every parameter after a backward pass."""
        for parameter in self.parameters():
            parameter.learn(learning_rate, weight_decay)


def _random_weights(
    rng: np.random.Generator, input_size: int, output_size: int
) -> Parameter:
    return Parameter(rng.normal(0, input_size**-0.5, (output_size, input_size)))


def _weight_gradient(grad_output: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    time_and_batch_axes = [*range(inputs.ndim - 2), inputs.ndim - 1]
    return np.tensordot(grad_output, inputs, (time_and_batch_axes, time_and_batch_axes))


class Dense(Layer):
    """Fully connected layer, with a tanh activation if `squashed` is true."""

    def __init__(
        self,
        rng: np.random.Generator,
        input_size: int,
        output_size: int,
        squashed: bool = False,
    ):
        self.weights = _random_weights(rng, input_size, output_size)
        self.bias = Parameter(np.zeros((output_size, 1)))
        self._squashed = squashed

    def __call__(self, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        outputs = self.weights.value @ inputs
        outputs += self.bias.value
        if self._squashed:
            np.tanh(outputs, out=outputs)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_output = (
                grad_output * (1 - outputs**2) if self._squashed else grad_output
            )
            self.weights.gradient = _weight_gradient(grad_output, inputs)
            self.bias.gradient = (
                grad_output.sum(axis=-1)
                .reshape(-1, len(self.bias.value))
                .sum(axis=0)[:, None]
            )
            return self.weights.value.T @ grad_output

        return outputs, backward


class Recurrent(Layer):
    """Base class for recurrent layers. The state stays 0 over leading padding, where `mask` is 0.

    Subclasses define the gate count `GATES` and `_step`, which returns the next hidden state, the next cell state and a
    backward function. That function maps the gradients of those states to those of the first four `_step` arguments.
    """

    GATES: int

    def __init__(self, rng: np.random.Generator, input_size: int, size: int):
        self.intake = Dense(rng, input_size, self.GATES * size)
        self.feedback = _random_weights(rng, size, self.GATES * size)
        self._size = size

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray, training: bool
    ) -> tuple[np.ndarray, Backward]:
        input_projs, input_backward = self.intake(inputs)
        gate_shape = self.GATES, self._size, inputs.shape[-1]
        outputs = np.zeros((len(inputs) + 1, *gate_shape[1:]), input_projs.dtype)
        cell, tape = outputs[0], []
        for t, (input_proj, step_mask) in enumerate(
            zip(input_projs.reshape(-1, *gate_shape), mask)
        ):
            hidden_proj = (self.feedback.value @ outputs[t]).reshape(gate_shape)
            outputs[t + 1], cell, step_backward = self._step(
                input_proj, hidden_proj, outputs[t], cell, step_mask
            )
            if training:
                tape.append(step_backward)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_input_proj = np.empty_like(input_projs)
            grad_hidden_proj = np.empty_like(input_projs)
            grad_hidden = 0.0
            grad_cell = 0.0
            for t in reversed(range(len(tape))):
                (
                    grad_input_proj[t],
                    grad_hidden_proj[t],
                    grad_hidden_direct,
                    grad_cell,
                ) = tape[t](grad_output[t] + grad_hidden, grad_cell)
                grad_hidden = (
                    grad_hidden_direct + self.feedback.value.T @ grad_hidden_proj[t]
                )
            self.feedback.gradient = _weight_gradient(grad_hidden_proj, outputs[:-1])
            return input_backward(grad_input_proj)

        return outputs[1:], backward


class GRU(Recurrent):
    """Gated recurrent unit (Cho et al., 2014). It has a hidden state but no separate cell state."""

    GATES = 3

    @staticmethod
    def _step(input_proj, hidden_proj, hidden, cell, step_mask):
        update_gate, reset_gate = sigmoid(input_proj[:2] + hidden_proj[:2])
        update_gate *= step_mask
        candidate = np.tanh(input_proj[2] + reset_gate * hidden_proj[2])

        def backward(grad_output, grad_cell):
            grad_candidate = grad_output * update_gate * (1 - candidate**2)
            grad_update_gate = (
                grad_output * (candidate - hidden) * update_gate * (1 - update_gate)
            )
            grad_gates = [
                grad_update_gate,
                grad_candidate * hidden_proj[2] * reset_gate * (1 - reset_gate),
            ]
            grad_input_proj, grad_hidden_proj = (
                np.concatenate([*grad_gates, grad])
                for grad in (grad_candidate, grad_candidate * reset_gate)
            )
            return (
                grad_input_proj,
                grad_hidden_proj,
                grad_output * (1 - update_gate),
                grad_cell,
            )

        return hidden + update_gate * (candidate - hidden), cell, backward


class LSTM(Recurrent):
    """Long short-term memory (Hochreiter and Schmidhuber, 1997), with a forget gate."""

    GATES = 4

    @staticmethod
    def _step(input_proj, hidden_proj, hidden, cell, step_mask):
        gates = input_proj + hidden_proj
        (input_gate, forget_gate, output_gate), candidate = sigmoid(gates[:3]), np.tanh(
            gates[3]
        )
        input_gate *= step_mask
        next_cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(next_cell)

        def backward(grad_output, grad_cell):
            grad_cell = grad_cell + grad_output * output_gate * (1 - cell_tanh**2)
            grad_input_gate = grad_cell * candidate * input_gate * (1 - input_gate)
            grad_forget_gate = grad_cell * cell * forget_gate * (1 - forget_gate)
            grad_output_gate = grad_output * cell_tanh * output_gate * (1 - output_gate)
            grad_candidate = grad_cell * input_gate * (1 - candidate**2)
            grad_gates = np.concatenate(
                [grad_input_gate, grad_forget_gate, grad_output_gate, grad_candidate]
            )
            return grad_gates, grad_gates, 0.0, grad_cell * forget_gate

        return output_gate * cell_tanh, next_cell, backward


class Bidirectional(Layer):
    """Runs recurrent layers over right-padded sequences in both directions and concatenates their outputs."""

    def __init__(
        self,
        layer_cls: type[Recurrent],
        rng: np.random.Generator,
        input_size: int,
        size: int,
    ):
        self.ahead = layer_cls(rng, input_size, size)
        self.behind = layer_cls(rng, input_size, size)

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray, training: bool
    ) -> tuple[np.ndarray, Backward]:
        fwd_outputs, fwd_backward = self.ahead(inputs, mask, training)
        rev_outputs, rev_backward = self.behind(inputs[::-1], mask[::-1], training)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_fwd, grad_rev = np.split(grad_output, 2, axis=1)
            return fwd_backward(grad_fwd) + rev_backward(grad_rev[::-1])[::-1]

        return np.concatenate([fwd_outputs, rev_outputs[::-1]], axis=1), backward


class AttentionPooling(Layer):
    """Averages over time, weighted by the softmax of a learned score. Each sequence needs at least one unmasked step."""

    def __init__(self, rng: np.random.Generator, input_size: int):
        self.relevance = Dense(rng, input_size, 1)

    def __call__(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        scores, scores_backward = self.relevance(states)
        scores = np.where(mask[:, None] > 0, scores, -np.inf)
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tfb->fb", weights[:, 0], states)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_scores = weights * ((states - pooled) * grad_output).sum(
                axis=1, keepdims=True
            )
            return weights * grad_output + scores_backward(grad_scores)

        return pooled, backward
