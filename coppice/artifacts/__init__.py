"""Manifests of model files and their verification against a file store."""
