"""DataFrame -> DataFrame operators of the card analytics engine."""
