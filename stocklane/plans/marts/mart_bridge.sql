SELECT * EXCLUDE (abc_class, xyz_class) FROM {{bridge_with_classes}}
