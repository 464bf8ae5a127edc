"""Starter training data for the classifiers, for use until you have labels of your own.

All examples are synthetic, generated from templates and a seed: no credential, address or page here is real.
"""
