"""Minimal ONNX models, encoded by protobuf field number so that the tests need no ONNX tooling."""

from __future__ import annotations

FLOAT, INT64, STRING, DOUBLE = 1, 7, 8, 11


def profit_per_city_number_model():
    """Build a model that divides `gp` by `city` cast to double.

    Inference raises for a non-numeric `city` and returns infinity for '0'.
    """
    cast_attribute = _encode_message((1, "to"), (3, DOUBLE), (20, 2))
    return _model(
        nodes=[
            _encode_message(
                (1, "city"), (2, "number"), (4, "Cast"), (5, cast_attribute)
            ),
            _encode_message((1, "gp"), (1, "number"), (2, "score"), (4, "Div")),
        ],
        inputs=[
            _encode_tensor_info("gp", DOUBLE, 1),
            _encode_tensor_info("city", STRING, 1),
        ],
        output=_encode_tensor_info("score", DOUBLE, 1),
    )


def row_mean_model(width):
    """Build a model that returns the mean of each row of a single matrix input."""
    axes_attribute = _encode_message((1, "axes"), (8, 1), (20, 7))
    return _model(
        nodes=[
            _encode_message(
                (1, "matrix"), (2, "score"), (4, "ReduceMean"), (5, axes_attribute)
            )
        ],
        inputs=[_encode_tensor_info("matrix", FLOAT, width)],
        output=_encode_tensor_info("score", FLOAT, 1),
    )


def identity_model(width, element_type=FLOAT):
    """Build a model that returns its matrix input unchanged instead of one score per row."""
    return _model(
        nodes=[_encode_message((1, "matrix"), (2, "score"), (4, "Identity"))],
        inputs=[_encode_tensor_info("matrix", element_type, width)],
        output=_encode_tensor_info("score", element_type, width),
    )


def _model(nodes, inputs, output):
    fields = [(1, node) for node in nodes] + [(11, tensor) for tensor in inputs]
    graph = _encode_message(*fields, (2, "test"), (12, output))
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_tensor_info(name, element_type, width):
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((1, width)))
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
    )


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
