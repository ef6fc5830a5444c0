"""A toxicity classifier: a bidirectional gated recurrent network with attention, using word and character features."""
