"""Training, tuning, saving and inspecting the six model families."""
