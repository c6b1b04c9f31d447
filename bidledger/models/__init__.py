"""Models trained on the export. Predictive models are trained on earlier years and evaluated on later ones."""

LAST_TRAINING_YEAR = 2018
