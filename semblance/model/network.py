"""NumPy implementation of the embedding network, run within a task on one batch of images at a time.

Three stages of 3 x 3 convolution, ReLU and 2 x 2 max pooling feed a dense layer whose output is
L2-normalized. All computation uses the dtype of the weights.
"""

import math
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import as_strided

from semblance.layout import EMBEDDING_DIM, MAX_GREY, IMAGE_SIZE

Weights = dict[str, np.ndarray]

# Shapes of the network's tensors. Kernels are indexed [row, column, input channel, output channel].
SHAPES = {
    "conv1_kernel": (3, 3, 1, 32),
    "conv1_bias": (32,),
    "conv2_kernel": (3, 3, 32, 64),
    "conv2_bias": (64,),
    "conv3_kernel": (3, 3, 64, 256),
    "conv3_bias": (256,),
    "dense_kernel": (256, EMBEDDING_DIM),
    "dense_bias": (EMBEDDING_DIM,),
}
_STAGES = ("conv1", "conv2", "conv3")

# Pooling drops the last row and column of odd-sized inputs, so only this top-left crop affects the output.
_VISIBLE_SIDE = 22

# Inference pads every batch to this size. BLAS picks its summation order by matrix shape,
# so a fixed shape makes each embedding independent of the other images in its batch.
_INFERENCE_BATCH_SIZE = 48


def random_weights(seed: int) -> Weights:
    """Initialize weights with Glorot-uniform kernels and zero biases."""
    rng = np.random.default_rng(seed)
    weights = {}
    for name, shape in SHAPES.items():
        limit = (
            np.sqrt(6 / (np.prod(shape[:-2]) * sum(shape[-2:])))
            if len(shape) > 1
            else 0.0
        )
        weights[name] = rng.uniform(-limit, limit, shape).astype(np.float32)
    return weights


def embed(weights: Weights, pixels: np.ndarray) -> np.ndarray:
    """Compute unit-length embeddings for flattened greyscale images, without dropout."""
    return _apply_in_batches(
        lambda batch: dense(weights, convolutions(weights, batch)[0])[0], pixels
    )


def features(weights: Weights, pixels: np.ndarray) -> np.ndarray:
    """Compute the dense layer's input features for flattened greyscale images, without dropout."""
    return _apply_in_batches(lambda batch: convolutions(weights, batch)[0], pixels)


def convolutions(
    weights: Weights,
    pixels: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Run the three convolution stages and return their output and a backward function.

    The backward function maps the output gradient to the weight gradients and can only be called once.
    """
    dtype = weights["conv1_kernel"].dtype
    x = (
        pixels.reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 1)[
            :, :_VISIBLE_SIDE, :_VISIBLE_SIDE
        ].astype(dtype)
        / MAX_GREY
    )
    saved_activations = []
    for stage in _STAGES:
        bias = weights[f"{stage}_bias"]
        kernel = weights[f"{stage}_kernel"].reshape(-1, len(bias))
        windows = _windows(x)
        patches = windows.reshape(-1, len(kernel))
        conv_output = (patches @ kernel).reshape(4, *windows.shape[2:5], len(bias))
        pooled = conv_output.max(axis=0)
        output = np.maximum(pooled + bias, 0)
        if dropout:
            output *= _dropout_mask(rng, output.shape, dropout)
            output /= 1 - dropout
        saved_activations.append((stage, x, patches, conv_output, pooled, output))
        x = output

    def backward(gradient: np.ndarray) -> Weights:
        gradients = {}
        while saved_activations:
            stage, inputs, patches, conv_output, pooled, output = (
                saved_activations.pop()
            )
            gradient = gradient.reshape(output.shape) * (output > 0) / (1 - dropout)
            conv_gradient = np.multiply(
                _max_pool_mask(conv_output, pooled), gradient, out=conv_output
            ).reshape(len(patches), -1)
            gradients[f"{stage}_bias"] = gradient.sum(axis=(0, 1, 2))
            gradients[f"{stage}_kernel"] = (patches.T @ conv_gradient).reshape(
                SHAPES[f"{stage}_kernel"]
            )
            if stage != _STAGES[0]:
                gradient = _input_gradient(
                    inputs, weights[f"{stage}_kernel"], conv_gradient
                )
        return gradients

    return x.reshape(len(x), -1), backward


def dense(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the dense layer and return unit vectors and a backward function for the weight and input gradients."""
    unnormalized = inputs @ weights["dense_kernel"] + weights["dense_bias"]
    norms = np.linalg.norm(unnormalized, axis=1, keepdims=True)
    norms[norms == 0] = np.inf
    vectors = unnormalized / norms

    def backward(gradient: np.ndarray) -> tuple[Weights, np.ndarray]:
        gradient = (
            gradient - vectors * (gradient * vectors).sum(axis=1, keepdims=True)
        ) / norms
        gradients = {
            "dense_kernel": inputs.T @ gradient,
            "dense_bias": gradient.sum(axis=0),
        }
        return gradients, gradient @ weights["dense_kernel"].T

    return vectors, backward


def _apply_in_batches(
    func: Callable[[np.ndarray], np.ndarray], pixels: np.ndarray
) -> np.ndarray:
    padded = np.pad(pixels, ((0, -len(pixels) % _INFERENCE_BATCH_SIZE), (0, 0)))
    return np.concatenate(
        [
            func(batch)
            for batch in padded.reshape(
                -1, _INFERENCE_BATCH_SIZE, IMAGE_SIZE * IMAGE_SIZE
            )
        ]
    )[: len(pixels)]


def _windows(x: np.ndarray) -> np.ndarray:
    """Return a view of the 3 x 3 windows, indexed [row offset, column offset, image, pooled row, pooled column, ...].

    The offsets within each 2 x 2 pooling block come first, so pooling is a maximum over four contiguous slices.
    """
    batch_size, input_size, _, channels = x.shape
    image_stride, row_stride, col_stride, channel_stride = x.strides
    pooled_size = (input_size - 2) // 2
    return as_strided(
        x,
        (2, 2, batch_size, pooled_size, pooled_size, 3, 3, channels),
        (
            row_stride,
            col_stride,
            image_stride,
            2 * row_stride,
            2 * col_stride,
            row_stride,
            col_stride,
            channel_stride,
        ),
    )


def _input_gradient(
    inputs: np.ndarray, kernel: np.ndarray, conv_gradient: np.ndarray
) -> np.ndarray:
    """Backpropagate a convolution's output gradient to its input, one kernel tap at a time."""
    gradient = np.zeros_like(inputs)
    windows = _windows(gradient)
    for i, j in np.ndindex(3, 3):
        tap = windows[..., i, j, :]
        tap += (conv_gradient @ kernel[i, j].T).reshape(tap.shape)
    return gradient


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, ...], dropout: float
) -> np.ndarray:
    """Generate a dropout mask. 16 random bits per element are enough, at a quarter of the cost of 64-bit draws."""
    bits = rng.bit_generator.random_raw(math.prod(shape) // 4).view(np.uint16)
    return bits.reshape(shape) >= int(dropout * 2**16)


def _max_pool_mask(conv_output: np.ndarray, pooled: np.ndarray) -> np.ndarray:
    """Return the argmax mask of each pooling block. Ties go to the first maximum in row-major order."""
    mask = conv_output == pooled
    for offset in range(1, 4):
        mask[offset] &= ~mask[:offset].any(axis=0)
    return mask
