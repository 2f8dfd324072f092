"""Principal component analysis of word matrices and of plain feature vectors.

Covariances are population covariances (divisor n), scores are not centred, and each component's
sign is normalized so that its largest-magnitude entry is positive.
"""
