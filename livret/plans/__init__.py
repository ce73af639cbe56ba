"""Composed jobs: the monthly risk snapshot, the closing-month segments,
the validated bank reload and the monthly panel partition."""
