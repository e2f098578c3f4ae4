"""Transform the raw product table into cleaned, encoded and scaled model inputs."""
