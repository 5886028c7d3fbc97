"""Evaluation of model scores against labels. Inputs have a 0/1 ``label``, a ``score`` and any grouping columns."""
