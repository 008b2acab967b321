"""DataFrame operators of the station jobs (batch and streaming alike)."""
