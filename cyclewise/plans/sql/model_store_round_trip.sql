SELECT model_version, tensor_name, shape, "values" FROM model_weights
