"""DataFrame-to-DataFrame operators: decoding, detections, monitor views, quality and encoding."""
