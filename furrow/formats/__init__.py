"""Payload formats: serialise and deserialise entire topics as JSON or framed Avro."""
