"""Churn modelling on MLlib: features, stratified split, scaling, training, evaluation, bundle."""
