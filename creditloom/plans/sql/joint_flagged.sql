SELECT *, (application_type IS NOT DISTINCT FROM 'joint')::BIGINT AS is_joint_app FROM loans
